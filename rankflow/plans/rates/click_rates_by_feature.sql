-- Click counts and rates by the values of five features.
WITH placed AS (SELECT * FROM clicks_train JOIN (SELECT DISTINCT * FROM displays) USING (display_id)),
owned AS (SELECT * FROM clicks_train JOIN promoted_content USING (ad_id)),
topics AS (SELECT DISTINCT document_id, tag_id FROM documents_tags WHERE kind = 'topic' AND confidence_level > 0.5),
features(feature, feature_value, clicked) AS (
    SELECT 'platform', platform, clicked FROM placed
    UNION ALL SELECT 'country', left(geo_location, 2), clicked FROM placed
    UNION ALL SELECT 'advertiser', advertiser_id::VARCHAR, clicked FROM owned
    UNION ALL SELECT 'publisher', publisher_id, clicked FROM owned JOIN documents_meta USING (document_id)
    UNION ALL SELECT 'topic', tag_id::VARCHAR, clicked FROM owned JOIN topics USING (document_id)
)
SELECT feature, feature_value, count(*) AS show_count, sum(clicked)::BIGINT AS click_count,
       click_count / (show_count + 10) AS rate
FROM features
WHERE feature_value <> ''
GROUP BY feature, feature_value
