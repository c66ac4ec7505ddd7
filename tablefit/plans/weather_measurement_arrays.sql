-- The 17 measurements as an array per observation; rows with a null are left out, NaN kept.
SELECT obs_id, [CAST(min_temp AS DOUBLE), CAST(max_temp AS DOUBLE), CAST(rainfall AS DOUBLE), CAST(evaporation AS DOUBLE), CAST(sunshine AS DOUBLE), CAST(wind_gust_speed AS DOUBLE), CAST(wind_speed_9am AS DOUBLE), CAST(wind_speed_3pm AS DOUBLE), CAST(humidity_9am AS DOUBLE), CAST(humidity_3pm AS DOUBLE), CAST(pressure_9am AS DOUBLE), CAST(pressure_3pm AS DOUBLE), CAST(cloud_9am AS DOUBLE), CAST(cloud_3pm AS DOUBLE), CAST(temp_9am AS DOUBLE), CAST(temp_3pm AS DOUBLE), CAST(risk_mm AS DOUBLE)] AS features
FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs)
WHERE min_temp IS NOT NULL
  AND max_temp IS NOT NULL
  AND rainfall IS NOT NULL
  AND evaporation IS NOT NULL
  AND sunshine IS NOT NULL
  AND wind_gust_speed IS NOT NULL
  AND wind_speed_9am IS NOT NULL
  AND wind_speed_3pm IS NOT NULL
  AND humidity_9am IS NOT NULL
  AND humidity_3pm IS NOT NULL
  AND pressure_9am IS NOT NULL
  AND pressure_3pm IS NOT NULL
  AND cloud_9am IS NOT NULL
  AND cloud_3pm IS NOT NULL
  AND temp_9am IS NOT NULL
  AND temp_3pm IS NOT NULL
  AND risk_mm IS NOT NULL
