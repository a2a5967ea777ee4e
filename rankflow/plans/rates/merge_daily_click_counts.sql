-- The table of ad click rates after all days are merged, computed in one pass.
WITH dates AS (SELECT DISTINCT display_id, epoch_ms(ts_ms + 1465876799998)::DATE AS display_date FROM displays)
SELECT ad_id, count(*) AS show_count, sum(clicked)::BIGINT AS click_count, click_count / (show_count + 10) AS rate,
       min(display_date) AS first_date, max(display_date) AS last_date
FROM clicks_train LEFT JOIN dates USING (display_id)
GROUP BY ad_id
