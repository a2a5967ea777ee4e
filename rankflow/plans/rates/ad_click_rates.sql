-- Counts, smoothed rate and prior score of each ad.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
)
SELECT ad_id, shows AS show_count, clicks AS click_count, clicks / (shows + 10) AS rate,
       CASE WHEN clicks > 0 THEN rate ELSE -shows END AS prior_score,
       sum(clicks) OVER () / sum(shows) OVER () AS global_rate
FROM counts
