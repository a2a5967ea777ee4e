-- Each document's origin and its tags with confidence above one half.
SELECT document_id, source_id, publisher_id,
       coalesce(list(tag_id ORDER BY tag_id) FILTER (kind = 'topic' AND confidence_level > 0.5), []) AS topics,
       coalesce(list(tag_id ORDER BY tag_id) FILTER (kind = 'category' AND confidence_level > 0.5), []) AS categories
FROM documents_meta FULL JOIN documents_tags USING (document_id)
GROUP BY ALL
