-- Typed tumour samples with every measurement and the diagnosis present, each distinct row once.
WITH typed AS (
  SELECT sample_id, clump_thickness, cell_size, cell_shape, adhesion, epithelial_size, CASE WHEN regexp_full_match(trim(bare_nuclei), '[+-]?[0-9]+') THEN TRY_CAST(trim(bare_nuclei) AS INTEGER) END AS bare_nuclei, bland_chromatin, normal_nucleoli, mitoses, diagnosis
  FROM tumor_samples
)
SELECT DISTINCT *
FROM typed
WHERE clump_thickness IS NOT NULL
  AND cell_size IS NOT NULL
  AND cell_shape IS NOT NULL
  AND adhesion IS NOT NULL
  AND epithelial_size IS NOT NULL
  AND bare_nuclei IS NOT NULL
  AND bland_chromatin IS NOT NULL
  AND normal_nucleoli IS NOT NULL
  AND mitoses IS NOT NULL
  AND diagnosis IS NOT NULL
