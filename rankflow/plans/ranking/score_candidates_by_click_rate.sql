-- Every candidate row with its ad's smoothed click rate.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
)
SELECT display_id, ad_id, clicks / (shows + 10) AS prop
FROM clicks_test LEFT JOIN counts USING (ad_id)
