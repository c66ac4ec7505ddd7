-- Selected weather columns of rows with no null, and no NaN in a double, among them.
SELECT obs_id,
       rain_tomorrow,
       min_temp,
       max_temp,
       rainfall,
       evaporation,
       sunshine,
       wind_gust_speed,
       wind_speed_9am,
       wind_speed_3pm,
       humidity_9am,
       humidity_3pm,
       pressure_9am,
       pressure_3pm,
       cloud_9am,
       cloud_3pm,
       temp_9am,
       temp_3pm,
       risk_mm,
       wind_dir_9am,
       wind_dir_3pm
FROM weather_obs
WHERE rain_tomorrow IS NOT NULL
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
  AND wind_dir_9am IS NOT NULL
  AND wind_dir_3pm IS NOT NULL
