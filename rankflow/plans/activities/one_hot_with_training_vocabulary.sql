-- One-hot slots by the vocabulary of the labelled activities.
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
vocabulary AS (
    SELECT block, code, (row_number() OVER (ORDER BY block, code) - 1)::INT AS slot
    FROM (SELECT DISTINCT block, code FROM cells WHERE outcome IS NOT NULL)
)
SELECT activity_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
       (19 - count(slot))::INT AS unknown_count
FROM cells LEFT JOIN vocabulary USING (block, code)
GROUP BY activity_id
