-- The rain label of each station and day that its next day's rainfall gives.
WITH parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(obs_date, '%m/%d/%Y'), try_strptime(obs_date, '%Y-%m-%d')) AS DATE) AS day
  FROM weather_obs
), latest AS (
  SELECT station_id,
         day,
         obs_id,
         CASE WHEN NOT isnan(rainfall) THEN rainfall END AS rain,
         CASE lower(trim(rain_tomorrow)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS rain_tomorrow
  FROM parsed
  WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY loaded_at DESC, obs_id DESC) = 1
), derived AS (
  SELECT a.station_id,
         a.day,
         a.obs_id,
         b.rain AS next_rainfall,
         a.rain_tomorrow AS given,
         CASE WHEN b.rain > 1 THEN 'Yes' WHEN b.rain <= 1 THEN 'No' END AS derived
  FROM latest a
  LEFT JOIN latest b ON b.station_id = a.station_id AND b.day = a.day + 1
)
SELECT *,
       coalesce(derived, given) AS label,
       CASE WHEN derived IS NULL AND given IS NULL THEN 'missing'
            WHEN derived IS NULL THEN 'kept'
            WHEN given IS NULL THEN 'filled'
            WHEN derived = given THEN 'same'
            ELSE 'changed' END AS status
FROM derived
