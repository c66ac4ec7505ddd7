-- Recent rain and pressure of each station and day, found by joining its other days.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), latest AS (
  SELECT station_id,
         day,
         CASE WHEN NOT isnan(rainfall) THEN rainfall END AS rain,
         CASE WHEN NOT isnan(pressure_3pm) THEN pressure_3pm END AS pressure,
         CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_tomorrow
  FROM parsed
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY loaded_at DESC, obs_id DESC) = 1
), week AS (
  SELECT a.station_id, a.day, sum(b.rain) AS rain_7d, count(b.rain) AS known_7d
  FROM latest a
  JOIN latest b ON b.station_id = a.station_id AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY ALL
)
SELECT a.station_id,
       a.day,
       b.rain AS rain_1d,
       w.rain_7d,
       w.known_7d,
       a.day - (SELECT max(c.day) FROM latest c WHERE c.station_id = a.station_id AND c.day <= a.day AND c.rain > 1) AS dry_days,
       a.pressure - b.pressure AS pressure_change,
       a.rain_tomorrow
FROM latest a
JOIN week w ON w.station_id = a.station_id AND w.day = a.day
LEFT JOIN latest b ON b.station_id = a.station_id AND b.day = a.day - 1
