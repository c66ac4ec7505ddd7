-- Heart training lines with slots of at most 4 distinct values recoded as categories:
-- 0 first if present, then the other values in ascending order; other slots unchanged.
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
), train AS (
  SELECT * FROM valid WHERE file_name LIKE 'heart/train-%'
), width AS (
  SELECT max(list_max(idx)) AS w FROM train
), slots AS (
  SELECT line_id, slot, coalesce(vals[list_position(idx, slot)], 0.0) AS value
  FROM (
    SELECT t.line_id, t.idx, t.vals, CAST(unnest(range(1, (SELECT w FROM width) + 1)) AS INTEGER) AS slot
    FROM train t
  )
), distinct_values AS (
  SELECT slot, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value FROM slots GROUP BY ALL
), categorical AS (
  SELECT slot FROM distinct_values GROUP BY slot HAVING count(*) <= 4
), codes AS (
  SELECT d.slot, d.value,
         CAST(row_number() OVER (PARTITION BY d.slot ORDER BY d.value <> 0, d.value) - 1 AS DOUBLE) AS code
  FROM distinct_values d JOIN categorical USING (slot)
), recoded AS (
  SELECT s.line_id, s.slot, coalesce(c.code, s.value) AS v
  FROM slots s LEFT JOIN codes c ON c.slot = s.slot AND c.value = s.value
)
SELECT line_id, list(v ORDER BY slot) AS features
FROM recoded
GROUP BY line_id
