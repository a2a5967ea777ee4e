-- Every activity's probability under the weights of outcome_model.
WITH categories AS (
    SELECT activity_id, feature,
           coalesce(try_cast(regexp_extract(category, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0) AS code
    FROM (
        SELECT * EXCLUDE (people_id)
        FROM (SELECT activity_id, people_id, activity_category, COLUMNS('^(char_[1-9])$') AS '\1_x' FROM activities)
        LEFT JOIN (SELECT people_id, group_1, COLUMNS('^(char_[1-9])$') AS '\1_y' FROM people) USING (people_id)
    ) UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (activity_id))))
),
numbers AS (
    SELECT * FROM (
        SELECT activity_id, 1 AS bias, COLUMNS('^char_[0-9][0-9]$')::INT,
               year(activity_date) AS year_x, month(activity_date) AS month_x, day(activity_date) AS day_x,
               (isodow(activity_date) > 5)::INT AS isweekend_x,
               year(person_date) AS year_y, month(person_date) AS month_y, day(person_date) AS day_y,
               (isodow(person_date) > 5)::INT AS isweekend_y
        FROM (SELECT activity_id, people_id, activity_date FROM activities) LEFT JOIN people USING (people_id)
    ) UNPIVOT (amount FOR feature IN (COLUMNS(* EXCLUDE (activity_id))))
    UNION ALL
    SELECT * FROM categories WHERE feature = 'char_1_y'
),
terms AS (
    SELECT activity_id, weight * amount AS term FROM numbers JOIN outcome_model USING (feature)
    UNION ALL
    SELECT activity_id, weight FROM categories JOIN outcome_model USING (feature, code) WHERE feature <> 'char_1_y'
)
SELECT activity_id, outcome IS NULL AS is_test,
       1 / (1 + exp(-least(greatest(coalesce(sum(term), 0), -35), 35))) AS probability
FROM activities LEFT JOIN terms USING (activity_id)
GROUP BY activity_id, outcome
