-- How the users of training and test overlap.
WITH in_train AS (
    SELECT DISTINCT uuid AS item FROM displays SEMI JOIN clicks_train USING (display_id) WHERE uuid IS NOT NULL
),
in_test AS (
    SELECT DISTINCT uuid AS item FROM displays SEMI JOIN clicks_test USING (display_id) WHERE uuid IS NOT NULL
)
SELECT count(a.item) AS train_users, count(b.item) AS test_users, count(*) - count(b.item) AS train_only,
       count(*) - count(a.item) AS test_only, count(*) FILTER (a.item = b.item) AS in_both
FROM in_train a FULL JOIN in_test b ON a.item = b.item
