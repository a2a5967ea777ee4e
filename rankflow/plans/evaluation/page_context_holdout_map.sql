-- MAP@12 of the ranking by page click rate on a tenth of the known displays.
WITH once AS (SELECT DISTINCT * FROM displays),
known AS (SELECT * FROM clicks_train SEMI JOIN displays USING (display_id)),
held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM known)
    QUALIFY row_number() OVER (ORDER BY md5(display_id::VARCHAR)) <= count(*) OVER () // 10
),
history AS (SELECT * FROM known ANTI JOIN held_out USING (display_id)),
validation AS (SELECT * FROM known SEMI JOIN held_out USING (display_id)),
pairs AS (
    SELECT document_id, ad_id, count(*) AS page_shows, sum(clicked)::BIGINT AS page_clicks
    FROM history JOIN once USING (display_id)
    GROUP BY ALL
),
scored AS (
    SELECT DISTINCT s.*, coalesce(page_clicks / (page_shows + 1), 0) AS score
    FROM validation s LEFT JOIN once USING (display_id) LEFT JOIN pairs USING (document_id, ad_id)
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
SELECT count(*) AS valid_displays, avg(ap) AS map_at_12
FROM quality
