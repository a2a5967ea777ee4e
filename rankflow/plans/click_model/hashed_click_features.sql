-- The hashed slots of every distinct show.
WITH shows AS (
    SELECT 'train' AS subset, display_id, ad_id, clicked AS label FROM clicks_train
    UNION SELECT 'test', display_id, ad_id, 0 FROM clicks_test
),
tokens AS (
    SELECT shows.*, unnest([
        'ad_id_' || ad_id, 'landing_id_' || p.document_id, 'campaign_id_' || campaign_id,
        'advertiser_id_' || advertiser_id, 'source_id_' || nullif(source_id, ''),
        'publisher_id_' || nullif(publisher_id, ''),
        'uuid_' || nullif(d.uuid, ''), 'document_id_' || d.document_id, 'platform_' || nullif(platform, ''),
        'geo_location_' || nullif(geo_location, ''),
        'loc_country_' || nullif(split_part(geo_location, '>', 1), ''),
        'loc_state_' || nullif(split_part(geo_location, '>', 2), ''),
        'loc_dma_' || nullif(split_part(geo_location, '>', 3), ''),
        'visited_' || (v.uuid IS NOT NULL)::INT
    ]) AS token
    FROM shows
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
    LEFT JOIN documents_meta m ON m.document_id = p.document_id
    LEFT JOIN (SELECT DISTINCT uuid, document_id FROM page_views) v ON v.uuid = d.uuid AND v.document_id = p.document_id
    UNION ALL
    SELECT shows.*, kind || '_' || tag_id
    FROM shows JOIN promoted_content USING (ad_id) JOIN documents_tags USING (document_id)
    WHERE kind IN ('topic', 'category') AND confidence_level > 0.5
)
SELECT subset, display_id, ad_id, label,
       list_sort(list((('0x' || left(md5(token), 8))::BIGINT % 1048576)::INT)) AS slots
FROM tokens
WHERE token IS NOT NULL
GROUP BY ALL
