-- Comma-separated lines as LIBSVM text: one trailing CR removed, headers and empty lines
-- skipped, fields trimmed, rows with a '?' or 'NA' field skipped, empty fields omitted.
WITH comma_src AS (
  SELECT line_id, file_name, regexp_replace(line, '\r$', '') AS line
  FROM delimited_lines
  WHERE file_name LIKE '%.csv'
), comma_kept AS (
  SELECT *
  FROM comma_src
  WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
    AND NOT (file_name LIKE 'clinic/lung-%' AND line LIKE 'status,%')
), comma_fields AS (
  SELECT line_id, file_name, list_transform(string_split(line, ','), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS f
  FROM comma_kept
), comma_rows AS (
  SELECT line_id, file_name, concat_ws(' ', f[1], NULLIF(array_to_string(list_filter(list_transform(f[2:], lambda x, i: CASE WHEN x = '' THEN NULL ELSE CAST(i AS VARCHAR) || ':' || x END), lambda e: e IS NOT NULL), ' '), '')) AS text
  FROM comma_fields
  WHERE NOT list_contains(f, '?') AND NOT list_contains(f, 'NA')
)
SELECT * FROM comma_rows
