-- Best accuracy of a one-threshold rule on each feature alone over the cleaned training rows,
-- the smallest threshold reaching it under the first rule that does, and whether it leaks the label.
WITH obs AS (
  SELECT DISTINCT ON (obs_id) * FROM weather_obs
), labelled AS (
  SELECT *, CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y FROM obs
), cleaned AS (
  SELECT y, CAST(min_temp AS DOUBLE) AS min_temp, CAST(max_temp AS DOUBLE) AS max_temp, CAST(rainfall AS DOUBLE) AS rainfall, CAST(evaporation AS DOUBLE) AS evaporation, CAST(sunshine AS DOUBLE) AS sunshine, CAST(wind_gust_speed AS DOUBLE) AS wind_gust_speed, CAST(wind_speed_9am AS DOUBLE) AS wind_speed_9am, CAST(wind_speed_3pm AS DOUBLE) AS wind_speed_3pm, CAST(humidity_9am AS DOUBLE) AS humidity_9am, CAST(humidity_3pm AS DOUBLE) AS humidity_3pm, CAST(pressure_9am AS DOUBLE) AS pressure_9am, CAST(pressure_3pm AS DOUBLE) AS pressure_3pm, CAST(cloud_9am AS DOUBLE) AS cloud_9am, CAST(cloud_3pm AS DOUBLE) AS cloud_3pm, CAST(temp_9am AS DOUBLE) AS temp_9am, CAST(temp_3pm AS DOUBLE) AS temp_3pm, CAST(risk_mm AS DOUBLE) AS risk_mm
  FROM labelled
  WHERE y IS NOT NULL
    AND wind_dir_9am IS NOT NULL AND upper(trim(wind_dir_9am)) <> 'NA'
    AND wind_dir_3pm IS NOT NULL AND upper(trim(wind_dir_3pm)) <> 'NA'
    AND min_temp IS NOT NULL AND NOT isnan(min_temp)
    AND max_temp IS NOT NULL AND NOT isnan(max_temp)
    AND rainfall IS NOT NULL AND NOT isnan(rainfall)
    AND evaporation IS NOT NULL AND NOT isnan(evaporation)
    AND sunshine IS NOT NULL AND NOT isnan(sunshine)
    AND wind_gust_speed IS NOT NULL
    AND wind_speed_9am IS NOT NULL
    AND wind_speed_3pm IS NOT NULL
    AND humidity_9am IS NOT NULL
    AND humidity_3pm IS NOT NULL
    AND pressure_9am IS NOT NULL AND NOT isnan(pressure_9am)
    AND pressure_3pm IS NOT NULL AND NOT isnan(pressure_3pm)
    AND cloud_9am IS NOT NULL
    AND cloud_3pm IS NOT NULL
    AND temp_9am IS NOT NULL AND NOT isnan(temp_9am)
    AND temp_3pm IS NOT NULL AND NOT isnan(temp_3pm)
    AND risk_mm IS NOT NULL AND NOT isnan(risk_mm)
), long AS (
  UNPIVOT cleaned ON min_temp, max_temp, rainfall, evaporation, sunshine, wind_gust_speed, wind_speed_9am, wind_speed_3pm, humidity_9am, humidity_3pm, pressure_9am, pressure_3pm, cloud_9am, cloud_3pm, temp_9am, temp_3pm, risk_mm INTO NAME feature VALUE value
), per_value AS (
  SELECT feature, value, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM long GROUP BY feature, value
), running AS (
  SELECT feature, value,
         sum(pos) OVER upto AS cum_pos, sum(neg) OVER upto AS cum_neg,
         sum(pos) OVER (PARTITION BY feature) AS all_pos, sum(neg) OVER (PARTITION BY feature) AS all_neg
  FROM per_value
  WINDOW upto AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rules AS (
  SELECT feature, value,
         CAST(cum_neg + all_pos - cum_pos AS DOUBLE) / (all_pos + all_neg) AS acc_above,
         CAST(cum_pos + all_neg - cum_neg AS DOUBLE) / (all_pos + all_neg) AS acc_below
  FROM running
), best AS (
  SELECT feature, max(acc_above) AS best_above, max(acc_below) AS best_below FROM rules GROUP BY feature
)
SELECT b.feature,
       greatest(b.best_above, b.best_below) AS best_accuracy,
       CASE WHEN b.best_above >= b.best_below
            THEN (SELECT min(r.value) FROM rules r WHERE r.feature = b.feature AND r.acc_above = b.best_above)
            ELSE (SELECT min(r.value) FROM rules r WHERE r.feature = b.feature AND r.acc_below = b.best_below)
       END AS best_threshold,
       greatest(b.best_above, b.best_below) >= 0.99 AS leak
FROM best b
