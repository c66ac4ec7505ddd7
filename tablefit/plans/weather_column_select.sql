-- The label, the 17 measurements and both wind directions of every observation row.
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
