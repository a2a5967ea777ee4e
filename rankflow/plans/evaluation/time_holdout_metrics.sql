-- Four metrics of the click rates up to the cutoff, on the shows after it.
WITH held_out AS (SELECT display_id FROM displays WHERE ts_ms > 950400000),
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
),
midranks AS (
    SELECT clicked, least(greatest(score, 1e-14), 1 - 1e-14) AS p,
           (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank
    FROM scored
)
SELECT count(*) AS valid_shows, (SELECT avg(ap) FROM quality) AS map_at_12, (SELECT avg(rr) FROM quality) AS mrr,
       avg(-ln(if(clicked = 1, p, 1 - p))) AS log_loss,
       (avg(midrank) FILTER (clicked = 1) - (sum(clicked) + 1) / 2) / nullif(sum(1 - clicked), 0) AS auc
FROM midranks
