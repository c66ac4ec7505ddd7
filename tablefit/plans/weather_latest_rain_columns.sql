-- The latest delivery per station and readable day, restricted to the rain columns.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY station_id, day ORDER BY loaded_at DESC, obs_id DESC) AS rn
  FROM parsed
  WHERE day IS NOT NULL
)
SELECT station_id,
       day,
       obs_id,
       loaded_at,
       CASE lower(trim(rain_today)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_today,
       rainfall,
       humidity_3pm,
       pressure_3pm,
       risk_mm,
       CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_tomorrow
FROM ranked
WHERE rn = 1
