-- Well-formed sensor vectors as full-width dense arrays (absent sparse slots 0, NaN kept).
SELECT vec_id,
       CASE WHEN indices IS NULL THEN "values"
            ELSE list_transform(range(0, size),
                                lambda s: coalesce("values"[list_position(indices, CAST(s AS INTEGER))], 0.0))
       END AS vector
FROM sensor_vectors
WHERE "values" IS NOT NULL AND size IS NOT NULL AND size >= 0
  AND NOT list_bool_or(list_transform("values", lambda x: x IS NULL)) IS TRUE
  AND (
        (indices IS NULL AND len("values") = size)
     OR (indices IS NOT NULL
         AND NOT list_bool_or(list_transform(indices, lambda x: x IS NULL)) IS TRUE
         AND len(indices) = len("values")
         AND len(list_distinct(indices)) = len(indices)
         AND NOT list_bool_or(list_transform(indices, lambda i: i < 0 OR i >= size)) IS TRUE)
      )
