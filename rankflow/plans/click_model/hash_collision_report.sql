-- Collisions among the ad and display tokens at five sizes of the feature space.
WITH tokens AS (
    SELECT unnest([
        'ad_id_' || ad_id, 'landing_id_' || p.document_id, 'campaign_id_' || campaign_id,
        'advertiser_id_' || advertiser_id
    ]) AS token FROM promoted_content p
    UNION
    SELECT unnest([
        'uuid_' || nullif(d.uuid, ''), 'document_id_' || d.document_id, 'platform_' || nullif(platform, ''),
        'geo_location_' || nullif(geo_location, '')
    ]) FROM displays d
),
trials AS (SELECT token, unnest([16, 18, 20, 22, 24]) AS bits FROM tokens WHERE token IS NOT NULL),
slots AS (SELECT bits, count(*) AS n FROM trials GROUP BY bits, ('0x' || left(md5(token), 8))::BIGINT % (1 << bits))
SELECT bits, coalesce(sum(n), 0)::BIGINT AS token_count, count(n) AS used_slots,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_tokens, coalesce(max(n), 0) AS largest_slot
FROM (SELECT unnest([16, 18, 20, 22, 24]) AS bits) LEFT JOIN slots USING (bits)
GROUP BY bits
