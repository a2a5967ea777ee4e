-- Each date's MAP@12 with click rates from earlier dates only.
WITH dated AS (
    SELECT s.*, epoch_ms(ts_ms + 1465876799998)::DATE AS display_date
    FROM clicks_train s JOIN (SELECT DISTINCT * FROM displays) USING (display_id)
),
rates AS (
    SELECT today.display_date, ad_id, sum(clicked) / (count(*) + 10) AS rate
    FROM (SELECT DISTINCT display_date FROM dated) today JOIN dated ON dated.display_date < today.display_date
    GROUP BY ALL
),
scored AS (SELECT DISTINCT *, coalesce(rate, 0) AS score FROM dated LEFT JOIN rates USING (display_date, ad_id)),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(clicked) OVER best_first AS hits
    FROM scored
    WINDOW best_first AS (PARTITION BY display_date, display_id ORDER BY score DESC, ad_id)
),
quality AS (
    SELECT display_date, display_id,
           coalesce(sum(hits / place) FILTER (clicked = 1 AND place <= 12) / least(sum(clicked), 12), 0) AS ap,
           coalesce(1 / min(place) FILTER (clicked = 1), 0) AS rr
    FROM ranked
    GROUP BY ALL
)
SELECT display_date, count(*) AS display_count, avg(ap) AS map_at_12
FROM quality
GROUP BY display_date
