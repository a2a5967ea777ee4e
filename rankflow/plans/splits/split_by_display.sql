-- A tenth of the displays, chosen by the digest of seed 42 and their id.
WITH held_out AS (
    SELECT display_id FROM (SELECT DISTINCT display_id FROM clicks_train)
    QUALIFY row_number() OVER (ORDER BY md5('42_' || display_id)) <= count(*) OVER () // 10
)
SELECT *, if(display_id IN (SELECT display_id FROM held_out), 'valid', 'train') AS subset
FROM clicks_train
