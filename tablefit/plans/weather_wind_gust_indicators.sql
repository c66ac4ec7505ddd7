-- Wind gust direction indexed by falling count (ties by text) and as k-1 indicators.
WITH obs AS (
  SELECT DISTINCT ON (obs_id) obs_id, wind_gust_dir FROM weather_obs
), known AS (
  SELECT * FROM obs WHERE wind_gust_dir IS NOT NULL
), categories AS (
  SELECT wind_gust_dir,
         row_number() OVER (ORDER BY n DESC, wind_gust_dir) - 1 AS idx,
         count(*) OVER () AS k
  FROM (SELECT wind_gust_dir, count(*) AS n FROM known GROUP BY wind_gust_dir)
)
SELECT r.obs_id,
       CAST(c.idx AS DOUBLE) AS category_index,
       CAST(list_transform(range(c.k - 1), lambda j: CASE WHEN j = c.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS indicators
FROM known r
JOIN categories c USING (wind_gust_dir)
