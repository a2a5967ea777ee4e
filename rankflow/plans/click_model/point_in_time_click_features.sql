-- Each distinct show with its click rates and visited flag from strictly earlier events.
WITH shows AS (
    SELECT * FROM (
        SELECT 'train' AS subset, * FROM clicks_train UNION ALL BY NAME SELECT 'test' AS subset, * FROM clicks_test
    )
    LEFT JOIN (SELECT DISTINCT display_id, uuid, document_id AS page, ts_ms FROM displays) USING (display_id)
    LEFT JOIN promoted_content USING (ad_id)
    LEFT JOIN (SELECT uuid, document_id, min(ts_ms) AS first_view FROM page_views GROUP BY ALL)
        USING (uuid, document_id)
),
dated AS (SELECT *, if(ts_ms IS NULL, NULL, clicked) AS known FROM shows)
SELECT DISTINCT subset, display_id, ad_id, clicked, ts_ms,
       count(known) OVER ad AS ad_shows,
       coalesce(sum(known) OVER ad, 0) / (count(known) OVER ad + 10) AS ad_rate,
       count(known) OVER on_page AS page_ad_shows,
       coalesce(sum(known) OVER on_page, 0) / (count(known) OVER on_page + 1) AS page_ad_rate,
       coalesce(first_view < ts_ms, false) AS visited_before
FROM dated
WINDOW
    ad AS (PARTITION BY ad_id ORDER BY ts_ms NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    on_page AS (PARTITION BY ad_id, page ORDER BY ts_ms NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
