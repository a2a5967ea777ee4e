-- Packed candidate lists by smoothed click rate; ties keep their position.
WITH counts AS (
    SELECT ad_id, count(*) AS shows, sum(clicked)::BIGINT AS clicks FROM clicks_train GROUP BY ad_id
),
lists AS (SELECT display_id, regexp_split_to_array(ad_ids, '[\s\pZ\x{0B}\x{85}]+') AS pieces FROM candidate_lists),
pieces AS (SELECT display_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM lists),
entries AS (
    SELECT display_id, place,
           CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS BIGINT) END AS ad_id
    FROM pieces
)
SELECT display_id,
       coalesce(string_agg(ad_id::VARCHAR, ' ' ORDER BY coalesce(clicks / (shows + 10), 0) DESC, place), '') AS ad_ids
FROM entries LEFT JOIN counts USING (ad_id)
GROUP BY display_id
