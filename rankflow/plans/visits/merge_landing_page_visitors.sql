-- The table of landing-page visitors after all weeks are merged, computed in one pass.
SELECT document_id, uuid, count(*) AS view_count, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM page_views SEMI JOIN promoted_content USING (document_id)
WHERE uuid IS NOT NULL
GROUP BY ALL
