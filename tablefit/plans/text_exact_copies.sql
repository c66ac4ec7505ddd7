-- Texts held by two or more distinct documents (one row per doc_id, null text ignored).
WITH docs AS (
  SELECT DISTINCT ON (doc_id) doc_id, text, label FROM text_docs WHERE text IS NOT NULL
)
SELECT min(doc_id) AS first_doc_id,
       count(*) AS docs,
       count(label) AS labelled,
       coalesce(max(label) = 1.0, false) AND coalesce(min(label) = 0.0, false) AS labels_disagree
FROM docs
GROUP BY text
HAVING count(*) >= 2
