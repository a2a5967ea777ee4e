-- Sparse vectors of 38 numbers and nineteen one-hot blocks.
WITH texts AS (
    SELECT activity_id, outcome, unnest(range(19)) AS block, unnest([
        group_1, activity_category, a.char_1, a.char_2, a.char_3, a.char_4, a.char_5, a.char_6,
        a.char_7, a.char_8, a.char_9, p.char_2, p.char_3, p.char_4, p.char_5, p.char_6, p.char_7, p.char_8, p.char_9
    ]) AS category
    FROM activities a LEFT JOIN people p USING (people_id)
),
cells AS (
    SELECT *, coalesce(try_cast(regexp_extract(category, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0) AS code FROM texts
),
pooled AS (
    SELECT activity_id, block, if(count(*) OVER (PARTITION BY block, code) = 1, 9999999, code) AS code FROM cells
),
vocabulary AS (
    SELECT block, code, (row_number() OVER (ORDER BY block, code) + 37)::INT AS slot
    FROM (SELECT DISTINCT block, code FROM pooled)
),
person_numbers AS (
    SELECT people_id, list_value(
        coalesce(try_cast(regexp_extract(char_1, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0),
        UNPACK(COLUMNS('^char_[0-9][0-9]$')::INT),
        year(person_date), month(person_date), day(person_date), (isodow(person_date) > 5)::INT
    ) AS numbers
    FROM people
),
entries AS (
    SELECT activity_id, unnest(range(38))::INT AS slot, unnest(list_concat(
        [year(activity_date), month(activity_date), day(activity_date), (isodow(activity_date) > 5)::INT], numbers
    ))::DOUBLE AS amount
    FROM activities LEFT JOIN person_numbers USING (people_id)
    UNION ALL
    SELECT activity_id, slot, 1 FROM pooled JOIN vocabulary USING (block, code)
)
SELECT activity_id, outcome, (SELECT 38 + count(*) FROM vocabulary)::INT AS vector_size,
       list(slot ORDER BY slot) AS slots, list(amount ORDER BY slot) AS slot_values
FROM entries JOIN activities USING (activity_id)
WHERE amount <> 0
GROUP BY activity_id, outcome
