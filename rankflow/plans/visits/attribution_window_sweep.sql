-- Agreement of one-to-one credits with clicks, for three windows.
WITH RECURSIVE turns AS (
    SELECT clicked, uuid, p.document_id, ts_ms,
           row_number() OVER (PARTITION BY uuid, p.document_id ORDER BY ts_ms, display_id, ad_id) AS turn
    FROM (SELECT DISTINCT * FROM clicks_train)
    JOIN (SELECT DISTINCT * FROM displays) USING (display_id)
    JOIN promoted_content p USING (ad_id)
),
visits AS (SELECT *, row_number() OVER (PARTITION BY uuid, document_id ORDER BY ts_ms) AS number FROM page_views),
walk(minutes, uuid, document_id, turn, last_claimed, clicked) AS (
    SELECT DISTINCT unnest([10, 60, 1440]), uuid, document_id, 0::BIGINT, 0::BIGINT, NULL::INT FROM visits
    UNION ALL
    SELECT minutes, s.uuid, s.document_id, s.turn, coalesce(min(v.number), w.last_claimed),
           min(s.clicked) FILTER (v.number IS NOT NULL)
    FROM walk w
    JOIN turns s ON s.uuid = w.uuid AND s.document_id = w.document_id AND s.turn = w.turn + 1
    LEFT JOIN visits v ON v.uuid = s.uuid AND v.document_id = s.document_id AND v.number > w.last_claimed
        AND v.ts_ms > s.ts_ms AND v.ts_ms < s.ts_ms + minutes * 60000
    GROUP BY minutes, s.uuid, s.document_id, s.turn, w.last_claimed
),
clicks AS (SELECT DISTINCT * FROM clicks_train WHERE clicked = 1)
SELECT minutes, count(clicked) AS credited_shows, count(*) FILTER (clicked = 1) AS credited_clicks,
       avg(clicked) AS precision, credited_clicks / nullif((SELECT count(*) FROM clicks), 0) AS recall
FROM (SELECT unnest([10, 60, 1440]) AS minutes) LEFT JOIN walk USING (minutes)
GROUP BY minutes
