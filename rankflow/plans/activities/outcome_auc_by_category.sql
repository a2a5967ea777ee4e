-- The AUC of the person's score per category, by the rank-sum formula.
WITH scored AS (
    SELECT outcome, p.char_38 AS score, unnest([
        -1, coalesce(try_cast(regexp_extract(activity_category, '^[A-Za-z]+ ([0-9]{1,9})$', 1) AS INT), 0)
    ]) AS category_code
    FROM activities JOIN people p USING (people_id)
    WHERE outcome IS NOT NULL
),
midranks AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS midrank
    FROM scored
    WINDOW by_score AS (PARTITION BY category_code ORDER BY score)
)
SELECT category_code, sum(outcome)::BIGINT AS positives, sum(1 - outcome)::BIGINT AS negatives,
       (avg(midrank) FILTER (outcome = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM midranks
GROUP BY category_code
