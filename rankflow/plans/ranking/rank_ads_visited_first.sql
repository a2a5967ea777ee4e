-- Each test display's ads in tiers, led by those whose landing page the user ever viewed.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
),
located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT DISTINCT * FROM clicks_test) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
scored AS (
    SELECT s.*, CASE
        WHEN EXISTS (SELECT 1 FROM page_views v WHERE v.uuid = s.uuid AND v.document_id = s.landing_id) THEN 1
        WHEN clicks > 0 THEN clicks / (shows + 10)
        WHEN shows > 0 THEN -shows
        ELSE (SELECT coalesce(avg(clicked), 0) FROM clicks_train)
    END AS score
    FROM located s LEFT JOIN counts USING (ad_id)
)
SELECT display_id, string_agg(ad_id::VARCHAR, ' ' ORDER BY score DESC, ad_id) AS ad_ids
FROM scored
GROUP BY display_id
