-- Every delivery of a station and day, numbered by arrival, with the time in which it was current.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), deliveries AS (
  SELECT *
  FROM parsed
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day, loaded_at ORDER BY obs_id DESC) = 1
)
SELECT station_id,
       day,
       row_number() OVER arrivals AS version,
       loaded_at AS valid_from,
       lead(loaded_at) OVER arrivals AS valid_to,
       obs_id,
       location,
       min_temp,
       max_temp,
       rainfall,
       evaporation,
       sunshine,
       wind_gust_dir,
       wind_gust_speed,
       wind_dir_9am,
       wind_dir_3pm,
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
       CASE lower(trim(rain_today)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_today,
       risk_mm,
       CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_tomorrow
FROM deliveries
WINDOW arrivals AS (PARTITION BY station_id, day ORDER BY loaded_at)
