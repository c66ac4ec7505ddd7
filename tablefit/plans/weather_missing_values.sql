-- Nulls, NaNs and 'NA' texts per column over one row per observation id, with their share.
WITH obs AS (SELECT DISTINCT ON (obs_id) * FROM weather_obs),
counts AS (
  SELECT 'obs_id' AS "column", count_if(obs_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'station_id' AS "column", count_if(station_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'location' AS "column", count_if(location IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(location)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'obs_date' AS "column", count_if(obs_date IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(obs_date)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'min_temp' AS "column", count_if(min_temp IS NULL) AS nulls, count_if(isnan(min_temp)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'max_temp' AS "column", count_if(max_temp IS NULL) AS nulls, count_if(isnan(max_temp)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'rainfall' AS "column", count_if(rainfall IS NULL) AS nulls, count_if(isnan(rainfall)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'evaporation' AS "column", count_if(evaporation IS NULL) AS nulls, count_if(isnan(evaporation)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'sunshine' AS "column", count_if(sunshine IS NULL) AS nulls, count_if(isnan(sunshine)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_gust_dir' AS "column", count_if(wind_gust_dir IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(wind_gust_dir)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_gust_speed' AS "column", count_if(wind_gust_speed IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_dir_9am' AS "column", count_if(wind_dir_9am IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(wind_dir_9am)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_dir_3pm' AS "column", count_if(wind_dir_3pm IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(wind_dir_3pm)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_speed_9am' AS "column", count_if(wind_speed_9am IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'wind_speed_3pm' AS "column", count_if(wind_speed_3pm IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'humidity_9am' AS "column", count_if(humidity_9am IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'humidity_3pm' AS "column", count_if(humidity_3pm IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'pressure_9am' AS "column", count_if(pressure_9am IS NULL) AS nulls, count_if(isnan(pressure_9am)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'pressure_3pm' AS "column", count_if(pressure_3pm IS NULL) AS nulls, count_if(isnan(pressure_3pm)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'cloud_9am' AS "column", count_if(cloud_9am IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'cloud_3pm' AS "column", count_if(cloud_3pm IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'temp_9am' AS "column", count_if(temp_9am IS NULL) AS nulls, count_if(isnan(temp_9am)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'temp_3pm' AS "column", count_if(temp_3pm IS NULL) AS nulls, count_if(isnan(temp_3pm)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'rain_today' AS "column", count_if(rain_today IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(rain_today)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'risk_mm' AS "column", count_if(risk_mm IS NULL) AS nulls, count_if(isnan(risk_mm)) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'rain_tomorrow' AS "column", count_if(rain_tomorrow IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, count_if(upper(trim(rain_tomorrow)) = 'NA') AS na_text, count(*) AS "rows"
  FROM obs
  UNION ALL
  SELECT 'loaded_at' AS "column", count_if(loaded_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS na_text, count(*) AS "rows"
  FROM obs
)
SELECT "column", nulls, nans, na_text, "rows",
       CAST(nulls + nans + na_text AS DOUBLE) / "rows" AS missing_share
FROM counts
