-- MAP@12 of four scoring policies on one holdout.
WITH once AS (SELECT DISTINCT * FROM displays),
held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM clicks_train)
    QUALIFY row_number() OVER (ORDER BY md5(display_id::VARCHAR)) <= count(*) OVER () // 10
),
history AS (SELECT * FROM clicks_train ANTI JOIN held_out USING (display_id)),
validation AS (SELECT * FROM clicks_train SEMI JOIN held_out USING (display_id)),
counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM history GROUP BY ad_id
),
pairs AS (
    SELECT document_id, ad_id, count(*) AS page_shows, sum(clicked)::BIGINT AS page_clicks
    FROM history JOIN once USING (display_id)
    GROUP BY ALL
),
located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT DISTINCT * FROM validation) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
signals AS (
    SELECT s.*, coalesce(clicks / (shows + 10), 0) AS click_rate,
           coalesce(page_clicks / (page_shows + 1), 0) AS page_context,
           CASE WHEN clicks > 0 THEN click_rate WHEN shows > 0 THEN -shows
                ELSE (SELECT avg(clicked) FROM history) END AS tiered,
           EXISTS (SELECT 1 FROM page_views v WHERE v.uuid = s.uuid AND v.document_id = s.landing_id) AS visited
    FROM located s
    LEFT JOIN counts USING (ad_id) LEFT JOIN once USING (display_id) LEFT JOIN pairs USING (document_id, ad_id)
),
policies AS (SELECT ['click_rate', 'page_context', 'tiered', 'visited_first'] AS labels),
scored AS (
    SELECT display_id, ad_id, clicked, unnest((SELECT labels FROM policies)) AS policy,
           unnest([click_rate, page_context, tiered, if(visited, 1, tiered)]) AS score
    FROM signals
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(clicked) OVER best_first AS hits
    FROM scored
    WINDOW best_first AS (PARTITION BY policy, display_id ORDER BY score DESC, ad_id)
),
quality AS (
    SELECT policy, display_id,
           coalesce(sum(hits / place) FILTER (clicked = 1 AND place <= 12) / least(sum(clicked), 12), 0) AS ap,
           coalesce(1 / min(place) FILTER (clicked = 1), 0) AS rr
    FROM ranked
    GROUP BY ALL
)
SELECT policy, count(ap) AS valid_displays, avg(ap) AS map_at_12, policy = 'visited_first' AS uses_later_views
FROM (SELECT unnest(labels) AS policy FROM policies) LEFT JOIN quality USING (policy)
GROUP BY policy
