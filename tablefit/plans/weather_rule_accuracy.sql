-- Accuracy of the rule 'rain when humidity_3pm >= 70' against the Yes/No label, and its complement.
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
SELECT acc AS accuracy,
       1 - acc AS error,
       acc * 100 AS accuracy_percent,
       (1 - acc) * 100 AS error_percent
FROM (
  SELECT CASE WHEN count(*) = 0 THEN NULL
              ELSE CAST(count_if(label = prediction) AS DOUBLE) / count(*) END AS acc
  FROM scored
)
