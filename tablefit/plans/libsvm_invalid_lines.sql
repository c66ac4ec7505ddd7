-- LIBSVM lines failing validation, with the first failed check.
WITH trimmed AS (
  SELECT line_id, file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM libsvm_lines
), tokens AS (
  SELECT line_id, file_name, t, regexp_split_to_array(t, '[ \t]+') AS toks
  FROM trimmed
), pairs AS (
  SELECT *, list_transform(toks[2:], lambda e: string_split(e, ':')) AS kv
  FROM tokens
), sides AS (
  SELECT *,
         list_transform(kv, lambda p: p[1]) AS raw_idx,
         list_transform(kv, lambda p: p[2]) AS raw_val
  FROM pairs
), checked AS (
  SELECT *,
         CASE
           WHEN t = '' THEN 'empty'
           WHEN NOT regexp_full_match(toks[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_label'
           WHEN list_bool_or(list_transform(kv, lambda p: len(p) <> 2)) THEN 'bad_token'
           WHEN list_bool_or(list_transform(raw_idx, lambda s: NOT regexp_full_match(s, '[0-9]+')
                                                  OR TRY_CAST(s AS INTEGER) IS NULL
                                                  OR TRY_CAST(s AS INTEGER) < 1)) THEN 'bad_index'
           WHEN list_bool_or(list_transform(raw_val, lambda s: NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'bad_value'
           WHEN list_bool_or(list_transform(raw_idx, lambda s, i: i > 1
                                                  AND TRY_CAST(s AS INTEGER) <= TRY_CAST(raw_idx[i - 1] AS INTEGER))) THEN 'unordered'
         END AS reason
  FROM sides
), valid AS (
  SELECT line_id, file_name,
         split_part(file_name, '/', 1) AS dataset,
         CASE WHEN regexp_matches(file_name, '/train-') THEN 'train'
              WHEN regexp_matches(file_name, '/test-') THEN 'test' END AS kind,
         CAST(toks[1] AS DOUBLE) AS label,
         list_transform(raw_idx, lambda s: CAST(s AS INTEGER)) AS idx,
         list_transform(raw_val, lambda s: CAST(s AS DOUBLE)) AS vals
  FROM checked
  WHERE reason IS NULL
)
SELECT line_id, file_name, reason FROM checked WHERE reason IS NOT NULL
