-- What is left of the labelled shows after each join of the wide table.
WITH reached AS (
    SELECT display_id, clicked, CASE
        WHEN ts_ms IS NULL THEN 1
        WHEN regexp_full_match(platform, '[0-9]{1,9}') IS NOT TRUE THEN 2
        WHEN ad_id NOT IN (SELECT ad_id FROM promoted_content) THEN 3
        WHEN document_id NOT IN (SELECT document_id FROM documents_tags WHERE kind = 'category') THEN 4
        ELSE 5
    END AS last_stage
    FROM clicks_train LEFT JOIN (SELECT DISTINCT * FROM displays) USING (display_id)
),
stages AS (
    SELECT n::INT AS stage, count(display_id) AS row_count, count(DISTINCT display_id) AS display_count,
           count(*) FILTER (clicked = 1) AS click_count
    FROM range(1, 6) t(n) LEFT JOIN reached ON last_stage >= n
    GROUP BY n
)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage) - row_count, 0) AS rows_lost
FROM stages
