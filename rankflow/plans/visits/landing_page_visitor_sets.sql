-- The distinct visitors of each landing page.
WITH visitors AS (
    SELECT DISTINCT document_id, uuid FROM page_views SEMI JOIN promoted_content USING (document_id) WHERE uuid <> ''
)
SELECT document_id, count(*) AS visitor_count, string_agg(uuid, ' ' ORDER BY uuid) AS uuids
FROM visitors
GROUP BY document_id
