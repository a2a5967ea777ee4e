-- Whether each show's user ever viewed its landing page.
WITH located AS (
    SELECT s.*, d.uuid, d.ts_ms AS show_ts_ms, p.document_id AS landing_id
    FROM (SELECT display_id, ad_id FROM clicks_train UNION SELECT display_id, ad_id FROM clicks_test) s
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
)
SELECT display_id, ad_id, uuid, landing_id,
       EXISTS (SELECT 1 FROM page_views v WHERE v.uuid = s.uuid AND v.document_id = s.landing_id) AS visited
FROM located s
