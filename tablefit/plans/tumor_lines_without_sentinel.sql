-- Tumour clinic lines split on commas, without lines holding a field that is exactly '?'.
SELECT line_id, file_name, string_split(line, ',') AS fields
FROM delimited_lines
WHERE file_name LIKE 'clinic/tumor-%'
  AND NOT list_contains(string_split(line, ','), '?')
