-- Unknown measurements replaced by the mean of place and month, of the place, or of all rows.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), latest AS (
  SELECT station_id,
         day,
         location,
         CASE WHEN NOT isnan(CAST(min_temp AS DOUBLE)) THEN CAST(min_temp AS DOUBLE) END AS min_temp,
         CASE WHEN NOT isnan(CAST(max_temp AS DOUBLE)) THEN CAST(max_temp AS DOUBLE) END AS max_temp,
         CASE WHEN NOT isnan(CAST(rainfall AS DOUBLE)) THEN CAST(rainfall AS DOUBLE) END AS rainfall,
         CASE WHEN NOT isnan(CAST(evaporation AS DOUBLE)) THEN CAST(evaporation AS DOUBLE) END AS evaporation,
         CASE WHEN NOT isnan(CAST(sunshine AS DOUBLE)) THEN CAST(sunshine AS DOUBLE) END AS sunshine,
         CASE WHEN NOT isnan(CAST(wind_gust_speed AS DOUBLE)) THEN CAST(wind_gust_speed AS DOUBLE) END AS wind_gust_speed,
         CASE WHEN NOT isnan(CAST(wind_speed_9am AS DOUBLE)) THEN CAST(wind_speed_9am AS DOUBLE) END AS wind_speed_9am,
         CASE WHEN NOT isnan(CAST(wind_speed_3pm AS DOUBLE)) THEN CAST(wind_speed_3pm AS DOUBLE) END AS wind_speed_3pm,
         CASE WHEN NOT isnan(CAST(humidity_9am AS DOUBLE)) THEN CAST(humidity_9am AS DOUBLE) END AS humidity_9am,
         CASE WHEN NOT isnan(CAST(humidity_3pm AS DOUBLE)) THEN CAST(humidity_3pm AS DOUBLE) END AS humidity_3pm,
         CASE WHEN NOT isnan(CAST(pressure_9am AS DOUBLE)) THEN CAST(pressure_9am AS DOUBLE) END AS pressure_9am,
         CASE WHEN NOT isnan(CAST(pressure_3pm AS DOUBLE)) THEN CAST(pressure_3pm AS DOUBLE) END AS pressure_3pm,
         CASE WHEN NOT isnan(CAST(cloud_9am AS DOUBLE)) THEN CAST(cloud_9am AS DOUBLE) END AS cloud_9am,
         CASE WHEN NOT isnan(CAST(cloud_3pm AS DOUBLE)) THEN CAST(cloud_3pm AS DOUBLE) END AS cloud_3pm,
         CASE WHEN NOT isnan(CAST(temp_9am AS DOUBLE)) THEN CAST(temp_9am AS DOUBLE) END AS temp_9am,
         CASE WHEN NOT isnan(CAST(temp_3pm AS DOUBLE)) THEN CAST(temp_3pm AS DOUBLE) END AS temp_3pm,
         CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_tomorrow
  FROM parsed
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY loaded_at DESC, obs_id DESC) = 1
), by_month AS (
  SELECT location, month(day) AS month, avg(min_temp) AS min_temp, avg(max_temp) AS max_temp, avg(rainfall) AS rainfall, avg(evaporation) AS evaporation, avg(sunshine) AS sunshine, avg(wind_gust_speed) AS wind_gust_speed, avg(wind_speed_9am) AS wind_speed_9am, avg(wind_speed_3pm) AS wind_speed_3pm, avg(humidity_9am) AS humidity_9am, avg(humidity_3pm) AS humidity_3pm, avg(pressure_9am) AS pressure_9am, avg(pressure_3pm) AS pressure_3pm, avg(cloud_9am) AS cloud_9am, avg(cloud_3pm) AS cloud_3pm, avg(temp_9am) AS temp_9am, avg(temp_3pm) AS temp_3pm FROM latest GROUP BY ALL
), by_place AS (
  SELECT location, avg(min_temp) AS min_temp, avg(max_temp) AS max_temp, avg(rainfall) AS rainfall, avg(evaporation) AS evaporation, avg(sunshine) AS sunshine, avg(wind_gust_speed) AS wind_gust_speed, avg(wind_speed_9am) AS wind_speed_9am, avg(wind_speed_3pm) AS wind_speed_3pm, avg(humidity_9am) AS humidity_9am, avg(humidity_3pm) AS humidity_3pm, avg(pressure_9am) AS pressure_9am, avg(pressure_3pm) AS pressure_3pm, avg(cloud_9am) AS cloud_9am, avg(cloud_3pm) AS cloud_3pm, avg(temp_9am) AS temp_9am, avg(temp_3pm) AS temp_3pm FROM latest GROUP BY ALL
), overall AS (
  SELECT avg(min_temp) AS min_temp, avg(max_temp) AS max_temp, avg(rainfall) AS rainfall, avg(evaporation) AS evaporation, avg(sunshine) AS sunshine, avg(wind_gust_speed) AS wind_gust_speed, avg(wind_speed_9am) AS wind_speed_9am, avg(wind_speed_3pm) AS wind_speed_3pm, avg(humidity_9am) AS humidity_9am, avg(humidity_3pm) AS humidity_3pm, avg(pressure_9am) AS pressure_9am, avg(pressure_3pm) AS pressure_3pm, avg(cloud_9am) AS cloud_9am, avg(cloud_3pm) AS cloud_3pm, avg(temp_9am) AS temp_9am, avg(temp_3pm) AS temp_3pm FROM latest
)
SELECT l.station_id,
       l.day,
       l.location,
       coalesce(l.min_temp, m.min_temp, p.min_temp, o.min_temp) AS min_temp,
       coalesce(l.max_temp, m.max_temp, p.max_temp, o.max_temp) AS max_temp,
       coalesce(l.rainfall, m.rainfall, p.rainfall, o.rainfall) AS rainfall,
       coalesce(l.evaporation, m.evaporation, p.evaporation, o.evaporation) AS evaporation,
       coalesce(l.sunshine, m.sunshine, p.sunshine, o.sunshine) AS sunshine,
       coalesce(l.wind_gust_speed, m.wind_gust_speed, p.wind_gust_speed, o.wind_gust_speed) AS wind_gust_speed,
       coalesce(l.wind_speed_9am, m.wind_speed_9am, p.wind_speed_9am, o.wind_speed_9am) AS wind_speed_9am,
       coalesce(l.wind_speed_3pm, m.wind_speed_3pm, p.wind_speed_3pm, o.wind_speed_3pm) AS wind_speed_3pm,
       coalesce(l.humidity_9am, m.humidity_9am, p.humidity_9am, o.humidity_9am) AS humidity_9am,
       coalesce(l.humidity_3pm, m.humidity_3pm, p.humidity_3pm, o.humidity_3pm) AS humidity_3pm,
       coalesce(l.pressure_9am, m.pressure_9am, p.pressure_9am, o.pressure_9am) AS pressure_9am,
       coalesce(l.pressure_3pm, m.pressure_3pm, p.pressure_3pm, o.pressure_3pm) AS pressure_3pm,
       coalesce(l.cloud_9am, m.cloud_9am, p.cloud_9am, o.cloud_9am) AS cloud_9am,
       coalesce(l.cloud_3pm, m.cloud_3pm, p.cloud_3pm, o.cloud_3pm) AS cloud_3pm,
       coalesce(l.temp_9am, m.temp_9am, p.temp_9am, o.temp_9am) AS temp_9am,
       coalesce(l.temp_3pm, m.temp_3pm, p.temp_3pm, o.temp_3pm) AS temp_3pm,
       CAST(l.min_temp IS NULL AND coalesce(m.min_temp, p.min_temp, o.min_temp) IS NOT NULL AS INTEGER)
       + CAST(l.max_temp IS NULL AND coalesce(m.max_temp, p.max_temp, o.max_temp) IS NOT NULL AS INTEGER)
       + CAST(l.rainfall IS NULL AND coalesce(m.rainfall, p.rainfall, o.rainfall) IS NOT NULL AS INTEGER)
       + CAST(l.evaporation IS NULL AND coalesce(m.evaporation, p.evaporation, o.evaporation) IS NOT NULL AS INTEGER)
       + CAST(l.sunshine IS NULL AND coalesce(m.sunshine, p.sunshine, o.sunshine) IS NOT NULL AS INTEGER)
       + CAST(l.wind_gust_speed IS NULL AND coalesce(m.wind_gust_speed, p.wind_gust_speed, o.wind_gust_speed) IS NOT NULL AS INTEGER)
       + CAST(l.wind_speed_9am IS NULL AND coalesce(m.wind_speed_9am, p.wind_speed_9am, o.wind_speed_9am) IS NOT NULL AS INTEGER)
       + CAST(l.wind_speed_3pm IS NULL AND coalesce(m.wind_speed_3pm, p.wind_speed_3pm, o.wind_speed_3pm) IS NOT NULL AS INTEGER)
       + CAST(l.humidity_9am IS NULL AND coalesce(m.humidity_9am, p.humidity_9am, o.humidity_9am) IS NOT NULL AS INTEGER)
       + CAST(l.humidity_3pm IS NULL AND coalesce(m.humidity_3pm, p.humidity_3pm, o.humidity_3pm) IS NOT NULL AS INTEGER)
       + CAST(l.pressure_9am IS NULL AND coalesce(m.pressure_9am, p.pressure_9am, o.pressure_9am) IS NOT NULL AS INTEGER)
       + CAST(l.pressure_3pm IS NULL AND coalesce(m.pressure_3pm, p.pressure_3pm, o.pressure_3pm) IS NOT NULL AS INTEGER)
       + CAST(l.cloud_9am IS NULL AND coalesce(m.cloud_9am, p.cloud_9am, o.cloud_9am) IS NOT NULL AS INTEGER)
       + CAST(l.cloud_3pm IS NULL AND coalesce(m.cloud_3pm, p.cloud_3pm, o.cloud_3pm) IS NOT NULL AS INTEGER)
       + CAST(l.temp_9am IS NULL AND coalesce(m.temp_9am, p.temp_9am, o.temp_9am) IS NOT NULL AS INTEGER)
       + CAST(l.temp_3pm IS NULL AND coalesce(m.temp_3pm, p.temp_3pm, o.temp_3pm) IS NOT NULL AS INTEGER) AS filled,
       l.rain_tomorrow
FROM latest l
JOIN by_month m ON m.location = l.location AND m.month = month(l.day)
JOIN by_place p ON p.location = l.location
CROSS JOIN overall o
