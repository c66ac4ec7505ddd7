-- The four confusion cells of the humidity rule with Yes positive, each over all scored rows.
WITH obs AS (
  SELECT obs_id, any_value(rain_tomorrow) AS rain_tomorrow, any_value(humidity_3pm) AS humidity_3pm
  FROM weather_obs
  GROUP BY obs_id
), labelled AS (
  SELECT obs_id,
         CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS label_text,
         humidity_3pm
  FROM obs
), scored AS (
  SELECT obs_id,
         label_text,
         CAST(CASE WHEN label_text = 'Yes' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
         CAST(CASE WHEN humidity_3pm >= 70 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS prediction
  FROM labelled
  WHERE label_text IS NOT NULL AND humidity_3pm IS NOT NULL
)
SELECT CASE WHEN total = 0 THEN NULL ELSE CAST(n_tp AS DOUBLE) / total END AS tp,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n_fp AS DOUBLE) / total END AS fp,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n_tn AS DOUBLE) / total END AS tn,
       CASE WHEN total = 0 THEN NULL ELSE CAST(n_fn AS DOUBLE) / total END AS fn
FROM (
  SELECT count(*) AS total,
         count_if(prediction = 1.0 AND label = 1.0) AS n_tp,
         count_if(prediction = 1.0 AND label <> 1.0) AS n_fp,
         count_if(prediction = label AND label <> 1.0) AS n_tn,
         count_if(prediction <> 1.0 AND label = 1.0) AS n_fn
  FROM scored
)
