-- Writable sensor rows as LIBSVM text: label, then position:value from 1 (every slot of a dense
-- row, the stored entries of a sparse row), whole numbers without a fraction.
WITH writable AS (
  SELECT vec_id, label, indices, "values"
  FROM sensor_vectors
  WHERE label IS NOT NULL
    AND "values" IS NOT NULL
    AND NOT list_bool_or(list_transform("values", lambda x: x IS NULL OR isnan(x))) IS TRUE
    AND (indices IS NULL OR len(indices) = len("values"))
), spelled AS (
  SELECT vec_id, label, len("values") AS entries,
         list_transform("values",
                        lambda v: CASE WHEN v = trunc(v) AND abs(v) < 1e15 THEN CAST(CAST(v AS BIGINT) AS VARCHAR)
                                       ELSE CAST(v AS VARCHAR) END) AS vals,
         indices
  FROM writable
), entries AS (
  SELECT vec_id, label, entries,
         CASE WHEN indices IS NULL
              THEN list_transform(vals, lambda v, i: CAST(i AS VARCHAR) || ':' || v)
              ELSE list_transform(vals, lambda v, i: CAST(indices[i] + 1 AS VARCHAR) || ':' || v)
         END AS parts
  FROM spelled
)
SELECT vec_id, concat_ws(' ', CAST(label AS VARCHAR), NULLIF(array_to_string(parts, ' '), '')) AS text, entries
FROM entries
