-- Rows of the display log per UTC hour.
SELECT date_trunc('hour', epoch_ms(ts_ms + 1465876799998)) AS hour_start,
       epoch_ms(ts_ms + 1465876799998)::DATE AS display_date, count(*) AS display_rows
FROM displays
GROUP BY ALL
