-- The violations of ten assumptions about the click inputs.
WITH shows AS (SELECT display_id, ad_id FROM clicks_train UNION SELECT display_id, ad_id FROM clicks_test),
clicks AS (SELECT count(DISTINCT ad_id) FILTER (clicked = 1) AS ads FROM clicks_train GROUP BY display_id)
SELECT 'no_click' AS check_name, count(*) AS violations FROM clicks WHERE ads = 0
UNION ALL SELECT 'several_clicks', count(*) FROM clicks WHERE ads > 1
UNION ALL SELECT 'repeated_train_rows', count(*) - count(DISTINCT (display_id, ad_id)) FROM clicks_train
UNION ALL SELECT 'repeated_test_rows', count(*) - count(DISTINCT (display_id, ad_id)) FROM clicks_test
UNION ALL SELECT 'repeated_displays', count(*) - count(DISTINCT display_id) FROM displays
UNION ALL SELECT 'display_in_both', count(DISTINCT display_id)
    FROM clicks_train SEMI JOIN clicks_test USING (display_id)
UNION ALL SELECT 'unknown_display', count(DISTINCT display_id) FROM shows ANTI JOIN displays USING (display_id)
UNION ALL SELECT 'unknown_ad', count(DISTINCT ad_id) FROM shows ANTI JOIN promoted_content USING (ad_id)
UNION ALL SELECT 'landing_without_meta', count(DISTINCT document_id)
    FROM promoted_content ANTI JOIN documents_meta USING (document_id)
UNION ALL SELECT 'bad_platform', count(DISTINCT display_id)
    FROM displays WHERE regexp_full_match(platform, '[0-9]{1,9}') IS NOT TRUE
