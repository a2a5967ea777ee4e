-- Clicks by when the user viewed the landing page.
WITH located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT DISTINCT * FROM clicks_train) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
timings AS (
    SELECT clicked, CASE
        WHEN bool_or(v.ts_ms - show_ts_ms BETWEEN 1 AND 3599999) THEN 'within_hour'
        WHEN bool_or(v.ts_ms - show_ts_ms >= 3600000) THEN 'later'
        WHEN bool_or(v.ts_ms - show_ts_ms <= 0) THEN 'earlier'
        ELSE 'never'
    END AS timing
    FROM located s LEFT JOIN page_views v ON v.uuid = s.uuid AND v.document_id = s.landing_id
    GROUP BY display_id, ad_id, clicked
)
SELECT timing, count(*) AS show_count, sum(clicked)::BIGINT AS click_count, avg(clicked) AS click_rate,
       sum(clicked) / nullif(sum(sum(clicked)) OVER (), 0) AS click_share
FROM timings
GROUP BY timing
