-- Each document's most confident category.
SELECT document_id, tag_id AS category_id, confidence_level
FROM documents_tags
WHERE kind = 'category'
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY confidence_level DESC, tag_id) = 1
