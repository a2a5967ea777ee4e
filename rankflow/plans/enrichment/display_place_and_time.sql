-- Each display's place and time, decoded.
SELECT DISTINCT display_id,
       split_part(coalesce(geo_location, ''), '>', 1) AS country,
       split_part(coalesce(geo_location, ''), '>', 2) AS state,
       split_part(coalesce(geo_location, ''), '>', 3) AS market,
       left(geo_location, 2) AS country_code, epoch_ms(ts_ms + 1465876799998) AS shown_at,
       shown_at::DATE AS display_date, date_trunc('hour', shown_at) AS hour_start
FROM displays
