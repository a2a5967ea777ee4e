-- Every tenth show in order of display and ad.
WITH numbered AS (SELECT row_number() OVER (ORDER BY display_id, ad_id) - 1 AS seq, * FROM clicks_train)
SELECT *, if(seq % 10 = 0, 'valid', 'train') AS subset
FROM numbered
