-- MAP@12 of the click-rate ranking for six smoothing constants.
WITH held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM clicks_train)
    QUALIFY row_number() OVER (ORDER BY md5(display_id::VARCHAR)) <= count(*) OVER () // 10
),
history AS (SELECT * FROM clicks_train ANTI JOIN held_out USING (display_id)),
validation AS (SELECT * FROM clicks_train SEMI JOIN held_out USING (display_id)),
counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM history GROUP BY ad_id
),
trials AS (SELECT DISTINCT *, unnest([0, 1, 3, 10, 30, 100]) AS reg FROM validation),
scored AS (SELECT *, coalesce(clicks / (shows + reg), 0) AS score FROM trials LEFT JOIN counts USING (ad_id)),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(clicked) OVER best_first AS hits
    FROM scored
    WINDOW best_first AS (PARTITION BY reg, display_id ORDER BY score DESC, ad_id)
),
quality AS (
    SELECT reg, display_id,
           coalesce(sum(hits / place) FILTER (clicked = 1 AND place <= 12) / least(sum(clicked), 12), 0) AS ap,
           coalesce(1 / min(place) FILTER (clicked = 1), 0) AS rr
    FROM ranked
    GROUP BY ALL
)
SELECT reg, count(ap) AS valid_displays, avg(ap) AS map_at_12
FROM (SELECT unnest([0, 1, 3, 10, 30, 100]) AS reg) LEFT JOIN quality USING (reg)
GROUP BY reg
