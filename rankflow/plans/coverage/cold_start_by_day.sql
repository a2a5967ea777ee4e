-- Test shows with something that training never saw, by date.
WITH once AS (SELECT DISTINCT * FROM displays),
history AS (SELECT * FROM clicks_train LEFT JOIN once USING (display_id)),
novelty AS (
    SELECT epoch_ms(ts_ms + 1465876799998)::DATE AS display_date,
           NOT EXISTS (SELECT 1 FROM history h WHERE h.ad_id = s.ad_id) AS new_ad,
           NOT EXISTS (SELECT 1 FROM history h WHERE h.document_id = d.document_id) AS new_page,
           NOT EXISTS (SELECT 1 FROM history h WHERE h.uuid = d.uuid) AS new_user,
           NOT EXISTS (SELECT 1 FROM history h WHERE h.ad_id = s.ad_id AND h.document_id = d.document_id) AS new_pair
    FROM (SELECT DISTINCT * FROM clicks_test) s JOIN once d USING (display_id)
)
SELECT display_date, count(*) AS show_count,
       count(*) FILTER (new_ad) AS new_ad_shows, count(*) FILTER (new_page) AS new_page_shows,
       count(*) FILTER (new_user) AS new_user_shows, count(*) FILTER (new_pair) AS new_pair_shows
FROM novelty
GROUP BY display_date
