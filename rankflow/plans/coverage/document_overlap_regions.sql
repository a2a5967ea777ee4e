-- The sizes of the seven regions of viewed, training and test documents.
WITH members AS (
    SELECT document_id, document_id IN (SELECT document_id FROM page_views) AS in_views,
           document_id IN (SELECT document_id FROM displays JOIN clicks_train USING (display_id)) AS in_train,
           document_id IN (SELECT document_id FROM displays JOIN clicks_test USING (display_id)) AS in_test
    FROM (SELECT document_id FROM page_views UNION SELECT document_id FROM displays)
),
regions AS (SELECT n & 1 > 0 AS in_views, n & 2 > 0 AS in_train, n & 4 > 0 AS in_test FROM range(1, 8) t(n))
SELECT in_views, in_train, in_test, count(document_id) AS document_count
FROM regions LEFT JOIN members USING (in_views, in_train, in_test)
GROUP BY ALL
