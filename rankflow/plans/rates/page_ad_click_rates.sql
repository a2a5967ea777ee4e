-- Counts and rate of each (page, ad) pair of the test displays.
WITH once AS (SELECT DISTINCT * FROM displays),
pairs AS (
    SELECT document_id, ad_id, count(*) AS page_shows, sum(clicked)::BIGINT AS page_clicks
    FROM clicks_train JOIN once USING (display_id)
    GROUP BY ALL
)
SELECT DISTINCT document_id, ad_id, coalesce(page_shows, 0) AS show_count, coalesce(page_clicks, 0) AS click_count,
       click_count / (show_count + 1) AS rate
FROM clicks_test JOIN once USING (display_id) LEFT JOIN pairs USING (document_id, ad_id)
