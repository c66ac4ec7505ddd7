-- Rows, correct and wrong predictions of the humidity rule, and both ratios.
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
SELECT total, correct, total - correct AS wrong,
       CASE WHEN total = 0 THEN NULL ELSE CAST(correct AS DOUBLE) / total END AS ratio_correct,
       CASE WHEN total = 0 THEN NULL ELSE CAST(total - correct AS DOUBLE) / total END AS ratio_wrong
FROM (SELECT count(*) AS total, count_if(label = prediction) AS correct FROM scored)
