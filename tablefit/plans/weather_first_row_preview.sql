-- Every column of the observation with the smallest obs_id: position, name, type and value as text.
WITH first_row AS (
  SELECT * FROM weather_obs ORDER BY obs_id LIMIT 1
)
SELECT 0 AS position, 'obs_id' AS name, 'bigint' AS type, CAST(obs_id AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 1 AS position, 'station_id' AS name, 'bigint' AS type, CAST(station_id AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 2 AS position, 'location' AS name, 'string' AS type, CAST(location AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 3 AS position, 'obs_date' AS name, 'string' AS type, CAST(obs_date AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 4 AS position, 'min_temp' AS name, 'double' AS type, CASE WHEN min_temp IS NULL THEN NULL WHEN isnan(min_temp) THEN 'NaN' ELSE CAST(min_temp AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 5 AS position, 'max_temp' AS name, 'double' AS type, CASE WHEN max_temp IS NULL THEN NULL WHEN isnan(max_temp) THEN 'NaN' ELSE CAST(max_temp AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 6 AS position, 'rainfall' AS name, 'double' AS type, CASE WHEN rainfall IS NULL THEN NULL WHEN isnan(rainfall) THEN 'NaN' ELSE CAST(rainfall AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 7 AS position, 'evaporation' AS name, 'double' AS type, CASE WHEN evaporation IS NULL THEN NULL WHEN isnan(evaporation) THEN 'NaN' ELSE CAST(evaporation AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 8 AS position, 'sunshine' AS name, 'double' AS type, CASE WHEN sunshine IS NULL THEN NULL WHEN isnan(sunshine) THEN 'NaN' ELSE CAST(sunshine AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 9 AS position, 'wind_gust_dir' AS name, 'string' AS type, CAST(wind_gust_dir AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 10 AS position, 'wind_gust_speed' AS name, 'int' AS type, CAST(wind_gust_speed AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 11 AS position, 'wind_dir_9am' AS name, 'string' AS type, CAST(wind_dir_9am AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 12 AS position, 'wind_dir_3pm' AS name, 'string' AS type, CAST(wind_dir_3pm AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 13 AS position, 'wind_speed_9am' AS name, 'int' AS type, CAST(wind_speed_9am AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 14 AS position, 'wind_speed_3pm' AS name, 'int' AS type, CAST(wind_speed_3pm AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 15 AS position, 'humidity_9am' AS name, 'int' AS type, CAST(humidity_9am AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 16 AS position, 'humidity_3pm' AS name, 'int' AS type, CAST(humidity_3pm AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 17 AS position, 'pressure_9am' AS name, 'double' AS type, CASE WHEN pressure_9am IS NULL THEN NULL WHEN isnan(pressure_9am) THEN 'NaN' ELSE CAST(pressure_9am AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 18 AS position, 'pressure_3pm' AS name, 'double' AS type, CASE WHEN pressure_3pm IS NULL THEN NULL WHEN isnan(pressure_3pm) THEN 'NaN' ELSE CAST(pressure_3pm AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 19 AS position, 'cloud_9am' AS name, 'int' AS type, CAST(cloud_9am AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 20 AS position, 'cloud_3pm' AS name, 'int' AS type, CAST(cloud_3pm AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 21 AS position, 'temp_9am' AS name, 'double' AS type, CASE WHEN temp_9am IS NULL THEN NULL WHEN isnan(temp_9am) THEN 'NaN' ELSE CAST(temp_9am AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 22 AS position, 'temp_3pm' AS name, 'double' AS type, CASE WHEN temp_3pm IS NULL THEN NULL WHEN isnan(temp_3pm) THEN 'NaN' ELSE CAST(temp_3pm AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 23 AS position, 'rain_today' AS name, 'string' AS type, CAST(rain_today AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 24 AS position, 'risk_mm' AS name, 'double' AS type, CASE WHEN risk_mm IS NULL THEN NULL WHEN isnan(risk_mm) THEN 'NaN' ELSE CAST(risk_mm AS VARCHAR) END AS value FROM first_row
UNION ALL
SELECT 25 AS position, 'rain_tomorrow' AS name, 'string' AS type, CAST(rain_tomorrow AS VARCHAR) AS value FROM first_row
UNION ALL
SELECT 26 AS position, 'loaded_at' AS name, 'timestamp' AS type, strftime(loaded_at, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(loaded_at) % 1000000 = 0 THEN '' ELSE rtrim('.' || lpad(CAST(microsecond(loaded_at) % 1000000 AS VARCHAR), 6, '0'), '0') END AS value FROM first_row
