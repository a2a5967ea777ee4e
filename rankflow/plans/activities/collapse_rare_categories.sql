-- The nineteen category codes, with those of a single activity pooled.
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
)
SELECT activity_id,
       codes[1] AS group_1, codes[2] AS activity_category, codes[3] AS char_1_x, codes[4] AS char_2_x,
       codes[5] AS char_3_x, codes[6] AS char_4_x, codes[7] AS char_5_x, codes[8] AS char_6_x,
       codes[9] AS char_7_x, codes[10] AS char_8_x, codes[11] AS char_9_x, codes[12] AS char_2_y,
       codes[13] AS char_3_y, codes[14] AS char_4_y, codes[15] AS char_5_y, codes[16] AS char_6_y,
       codes[17] AS char_7_y, codes[18] AS char_8_y, codes[19] AS char_9_y
FROM (SELECT activity_id, list(code ORDER BY block) AS codes FROM pooled GROUP BY activity_id)
