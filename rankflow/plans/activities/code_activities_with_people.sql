-- Activities and their people as numbers.
WITH coded_activities AS (
    SELECT activity_id, people_id, outcome,
           coalesce(try_cast(regexp_extract(activity_category, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0)
               AS activity_category,
           coalesce(try_cast(regexp_extract(COLUMNS('^char_[1-9]$'), '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0)
               AS '\0_x',
           year(activity_date)::INT AS year_x, month(activity_date)::INT AS month_x,
           day(activity_date)::INT AS day_x, (isodow(activity_date) > 5)::INT AS isweekend_x
    FROM activities
),
coded_people AS (
    SELECT people_id, coalesce(try_cast(regexp_extract(group_1, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0) AS group_1,
           coalesce(try_cast(regexp_extract(COLUMNS('^char_[1-9]$'), '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0)
               AS '\0_y',
           COLUMNS('^char_[0-9][0-9]$')::INT,
           year(person_date)::INT AS year_y, month(person_date)::INT AS month_y,
           day(person_date)::INT AS day_y, (isodow(person_date) > 5)::INT AS isweekend_y
    FROM people
)
SELECT * FROM coded_activities LEFT JOIN coded_people USING (people_id)
