-- The slots of each distinct test show and of their interactions.
WITH tokens AS (
    SELECT display_id, ad_id, unnest([
        'ad_id_' || ad_id, 'landing_id_' || p.document_id, 'campaign_id_' || campaign_id,
        'advertiser_id_' || advertiser_id,
        'uuid_' || nullif(d.uuid, ''), 'document_id_' || d.document_id, 'platform_' || nullif(platform, ''),
        'geo_location_' || nullif(geo_location, '')
    ]) AS token
    FROM (SELECT DISTINCT * FROM clicks_test)
    LEFT JOIN (SELECT DISTINCT * FROM displays) d USING (display_id)
    LEFT JOIN promoted_content p USING (ad_id)
),
hashed AS (
    SELECT *, (('0x' || left(md5(token), 8))::BIGINT % 1048576)::INT AS slot FROM tokens WHERE token IS NOT NULL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY display_id, ad_id ORDER BY slot) AS place FROM hashed),
crossed AS (
    SELECT display_id, ad_id,
           list_sort(list((('0x' || left(md5(a.slot || '_' || b.slot), 8))::BIGINT % 1048576)::INT)) AS crosses
    FROM placed a JOIN placed b USING (display_id, ad_id)
    WHERE a.place < b.place
    GROUP BY ALL
),
plain AS (SELECT display_id, ad_id, list_sort(list(slot)) AS slots FROM hashed GROUP BY ALL)
SELECT plain.*, coalesce(crosses, []) AS crosses
FROM plain LEFT JOIN crossed USING (display_id, ad_id)
