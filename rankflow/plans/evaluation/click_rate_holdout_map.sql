-- MAP@12 of the click-rate ranking on a tenth of the displays.
WITH held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM clicks_train)
    QUALIFY row_number() OVER (ORDER BY md5(display_id::VARCHAR)) <= count(*) OVER () // 10
),
history AS (SELECT * FROM clicks_train ANTI JOIN held_out USING (display_id)),
validation AS (SELECT * FROM clicks_train SEMI JOIN held_out USING (display_id)),
counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM history GROUP BY ad_id
),
scored AS (
    SELECT DISTINCT s.*, coalesce(clicks / (shows + 10), 0) AS score
    FROM validation s LEFT JOIN counts USING (ad_id)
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
SELECT (SELECT count(*) FROM history) AS train_rows, (SELECT count(*) FROM validation) AS valid_rows,
       count(*) AS valid_displays, avg(ap) AS map_at_12
FROM quality
