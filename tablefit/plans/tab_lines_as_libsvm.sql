-- Tab-separated lines as LIBSVM text: empty lines skipped, fields trimmed, empty fields omitted.
WITH tab_src AS (
  SELECT line_id, file_name, line
  FROM delimited_lines
  WHERE file_name LIKE '%.tsv' AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), tab_fields AS (
  SELECT line_id, file_name, list_transform(string_split(line, chr(9)), lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS f
  FROM tab_src
), tab_rows AS (
  SELECT line_id, file_name, concat_ws(' ', f[1], NULLIF(array_to_string(list_filter(list_transform(f[2:], lambda x, i: CASE WHEN x = '' THEN NULL ELSE CAST(i AS VARCHAR) || ':' || x END), lambda e: e IS NOT NULL), ' '), '')) AS text
  FROM tab_fields
)
SELECT * FROM tab_rows
