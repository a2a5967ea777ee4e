-- The hundred ads with the best smoothed click rate.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
),
rates AS (SELECT ad_id, shows AS show_count, clicks AS click_count, clicks / (shows + 10) AS rate FROM counts)
SELECT row_number() OVER (ORDER BY rate DESC, ad_id)::INT AS ad_rank, rates.*, campaign_id, advertiser_id
FROM rates LEFT JOIN promoted_content USING (ad_id)
QUALIFY ad_rank <= 100
