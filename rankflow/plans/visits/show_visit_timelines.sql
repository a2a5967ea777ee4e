-- Show times and view times per user and landing page.
WITH located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT DISTINCT * FROM clicks_test) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
shown AS (SELECT uuid, landing_id, list(show_ts_ms ORDER BY show_ts_ms) AS show_times FROM located GROUP BY ALL),
viewed AS (
    SELECT uuid, document_id AS landing_id, list(ts_ms ORDER BY ts_ms) AS visit_times FROM page_views GROUP BY ALL
)
SELECT * FROM shown JOIN viewed USING (uuid, landing_id)
