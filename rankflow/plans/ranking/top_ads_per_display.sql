-- The twelve best ads of each test display.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
),
scored AS (
    SELECT DISTINCT s.*, coalesce(clicks / (shows + 10), 0) AS score
    FROM clicks_test s LEFT JOIN counts USING (ad_id)
)
SELECT display_id, row_number() OVER (PARTITION BY display_id ORDER BY score DESC, ad_id)::INT AS ad_rank, ad_id, score
FROM scored
QUALIFY ad_rank <= 12
