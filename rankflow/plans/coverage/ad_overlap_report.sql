-- How the ads of training and test overlap.
WITH in_train AS (SELECT DISTINCT ad_id AS item FROM clicks_train),
in_test AS (SELECT DISTINCT ad_id AS item FROM clicks_test)
SELECT count(a.item) AS train_ads, count(b.item) AS test_ads, count(*) - count(b.item) AS train_only,
       count(*) - count(a.item) AS test_only, count(*) FILTER (a.item = b.item) AS in_both,
       100 * test_only / nullif(test_ads, 0) AS unseen_percent
FROM in_train a FULL JOIN in_test b ON a.item = b.item
