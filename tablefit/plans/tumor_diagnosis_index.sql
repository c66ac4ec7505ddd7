-- Diagnosis labels as decimal text with their counts, indexed by falling count (ties by text).
WITH counts AS (
  SELECT CAST(CAST(diagnosis AS DOUBLE) AS VARCHAR) AS label, count(*) AS n
  FROM tumor_samples
  WHERE diagnosis IS NOT NULL
  GROUP BY 1
)
SELECT label, n AS "rows", CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index
FROM counts
