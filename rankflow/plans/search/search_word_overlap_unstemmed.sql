-- Search words found literally in title and description.
WITH texts AS (
    SELECT id, regexp_extract_all(lower(coalesce(search_term, '')), '[^\s\pZ\x{0B}\x{85}]+') AS words,
           lower(coalesce(product_title, '')) AS title, lower(coalesce(product_description, '')) AS description
    FROM search_pairs LEFT JOIN product_descriptions USING (product_uid)
)
SELECT id, len(words)::INT AS len_of_query,
       len([word FOR word IN words IF contains(title, word)])::INT AS word_in_title,
       len([word FOR word IN words IF contains(description, word)])::INT AS word_in_description
FROM texts
