-- The shows strictly after the cutoff.
SELECT s.*, ts_ms, if(ts_ms > 950400000, 'valid', 'train') AS subset
FROM clicks_train s LEFT JOIN (SELECT DISTINCT * FROM displays) USING (display_id)
