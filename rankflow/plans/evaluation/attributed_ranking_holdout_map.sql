-- MAP@12 of the ranking by attributed visits on a quarter of the displays.
WITH RECURSIVE held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM clicks_train)
    QUALIFY row_number() OVER (ORDER BY md5(display_id::VARCHAR)) <= count(*) OVER () // 4
),
history AS (SELECT * FROM clicks_train ANTI JOIN held_out USING (display_id)),
validation AS (SELECT * FROM clicks_train SEMI JOIN held_out USING (display_id)),
counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM history GROUP BY ad_id
),
located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT DISTINCT * FROM validation) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY uuid, landing_id ORDER BY show_ts_ms, display_id, ad_id) AS turn
    FROM located
),
visits AS (
    SELECT uuid, document_id AS landing_id, ts_ms,
           row_number() OVER (PARTITION BY uuid, document_id ORDER BY ts_ms) AS number
    FROM page_views
),
walk(uuid, landing_id, turn, last_claimed, visit_ts_ms) AS (
    SELECT DISTINCT uuid, landing_id, 0::BIGINT, 0::BIGINT, NULL::BIGINT FROM visits
    UNION ALL
    SELECT s.uuid, s.landing_id, s.turn, coalesce(min(v.number), w.last_claimed), min(v.ts_ms)
    FROM walk w
    JOIN turns s ON s.uuid = w.uuid AND s.landing_id = w.landing_id AND s.turn = w.turn + 1
    LEFT JOIN visits v ON v.uuid = s.uuid AND v.landing_id = s.landing_id AND v.number > w.last_claimed
        AND v.ts_ms > s.show_ts_ms AND v.ts_ms < s.show_ts_ms + 3600000
    GROUP BY s.uuid, s.landing_id, s.turn, w.last_claimed
),
credited AS (SELECT turns.*, visit_ts_ms FROM turns LEFT JOIN walk USING (uuid, landing_id, turn)),
scored AS (
    SELECT s.*, CASE
        WHEN visit_ts_ms IS NOT NULL THEN 1
        WHEN clicks > 0 THEN clicks / (shows + 10)
        WHEN shows > 0 THEN -shows
        ELSE (SELECT coalesce(avg(clicked), 0) FROM history)
    END AS score
    FROM credited s LEFT JOIN counts USING (ad_id)
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(clicked) OVER best_first AS hits
    FROM scored
    WINDOW best_first AS (PARTITION BY display_id ORDER BY score DESC, ad_id)
),
quality AS (
    SELECT display_id,
           coalesce(sum(hits / place) FILTER (clicked = 1 AND place <= 12) / least(sum(clicked), 12), 0) AS ap,
           coalesce(1 / min(place) FILTER (clicked = 1), 0) AS rr
    FROM ranked
    GROUP BY ALL
)
SELECT count(*) AS valid_displays, (SELECT count(visit_ts_ms) FROM credited) AS attributed_shows, avg(ap) AS map_at_12
FROM quality
