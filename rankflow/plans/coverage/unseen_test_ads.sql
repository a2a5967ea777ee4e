-- The test ads without click history.
SELECT ad_id, count(DISTINCT display_id) AS display_count, advertiser_id
FROM clicks_test ANTI JOIN clicks_train USING (ad_id) LEFT JOIN promoted_content USING (ad_id)
GROUP BY ALL
