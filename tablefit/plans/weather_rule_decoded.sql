-- Humidity-rule predictions read as label indices into Yes/No ordered by falling count.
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
), dictionary AS (
  SELECT label_text, row_number() OVER (ORDER BY n DESC, label_text) - 1 AS idx
  FROM (SELECT label_text, count(*) AS n FROM scored GROUP BY label_text)
)
SELECT s.obs_id, s.prediction, d.label_text AS predicted_label
FROM scored s
LEFT JOIN dictionary d ON d.idx = s.prediction
