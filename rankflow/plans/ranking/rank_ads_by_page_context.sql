-- Each test display's ads by their click rate on its page.
WITH once AS (SELECT DISTINCT * FROM displays),
pairs AS (
    SELECT document_id, ad_id, count(*) AS page_shows, sum(clicked)::BIGINT AS page_clicks
    FROM clicks_train JOIN once USING (display_id)
    GROUP BY ALL
),
scored AS (
    SELECT DISTINCT s.*, coalesce(page_clicks / (page_shows + 1), 0) AS score
    FROM clicks_test s LEFT JOIN once USING (display_id) LEFT JOIN pairs USING (document_id, ad_id)
)
SELECT display_id, string_agg(ad_id::VARCHAR, ' ' ORDER BY score DESC, ad_id) AS ad_ids
FROM scored
GROUP BY display_id
