-- Kolmogorov-Smirnov distance of each measurement's values in a year from those of all earlier years.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), latest AS (
  SELECT year(day) AS year,
         COLUMNS('^(min_temp|max_temp|rainfall|evaporation|sunshine|wind_gust_speed|wind_speed_.*|humidity_.*|pressure_.*|cloud_.*|temp_.*)$')::DOUBLE
  FROM parsed
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY loaded_at DESC, obs_id DESC) = 1
), long AS (
  SELECT year, measurement, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM latest UNPIVOT INCLUDE NULLS (value FOR measurement IN (COLUMNS(* EXCLUDE (year))))
), sizes AS (
  SELECT a.year, a.measurement, a.known, a.missing, coalesce(sum(b.known), 0)::BIGINT AS earlier_known
  FROM (SELECT year, measurement, count(value) AS known, count(*) - count(value) AS missing FROM long GROUP BY ALL) a
  LEFT JOIN (SELECT year, measurement, count(value) AS known FROM long GROUP BY ALL) b
    ON b.measurement = a.measurement AND b.year < a.year
  GROUP BY ALL
), counts AS (
  SELECT year, measurement, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT s.year, s.measurement, x.value,
         sum(CASE WHEN c.year = s.year THEN c.n ELSE 0 END) / any_value(s.known) AS own,
         sum(CASE WHEN c.year < s.year THEN c.n ELSE 0 END) / any_value(s.earlier_known) AS earlier
  FROM sizes s
  JOIN (SELECT DISTINCT measurement, value FROM counts) x ON x.measurement = s.measurement
  JOIN counts c ON c.measurement = s.measurement AND c.year <= s.year AND c.value <= x.value
  WHERE s.known > 0 AND s.earlier_known > 0
  GROUP BY ALL
)
SELECT s.year, s.measurement, s.known, s.missing, s.earlier_known, max(abs(own - earlier)) AS distance
FROM sizes s
LEFT JOIN shares d ON d.year = s.year AND d.measurement = s.measurement
GROUP BY ALL
