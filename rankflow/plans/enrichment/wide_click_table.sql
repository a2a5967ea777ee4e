-- Labelled shows with platform, place, advertiser and page category.
WITH once AS (SELECT DISTINCT * FROM displays),
categories AS (
    SELECT document_id, tag_id AS category_id, confidence_level
    FROM documents_tags
    WHERE kind = 'category'
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY confidence_level DESC, tag_id) = 1
)
SELECT display_id, ad_id, clicked = 1 AS clicked, d.document_id, try_cast(platform AS INT) AS platform, geo_location,
       advertiser_id, category_id, left(geo_location, 2) AS country
FROM clicks_train
JOIN once d USING (display_id)
JOIN promoted_content USING (ad_id)
JOIN categories c ON c.document_id = d.document_id
WHERE regexp_full_match(platform, '[0-9]{1,9}')
