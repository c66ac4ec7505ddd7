-- Ridge regression of temp_3pm on max_temp and humidity_3pm, solved from population moments:
-- (C + (0.001 / var_y) diag(C)) w = cov(x, y), intercept = mean_y - w . mean_x.
WITH obs AS (
  SELECT DISTINCT ON (obs_id) obs_id, temp_3pm, max_temp, humidity_3pm FROM weather_obs
), rows_used AS (
  SELECT CAST(temp_3pm AS DOUBLE) AS y, CAST(max_temp AS DOUBLE) AS x1, CAST(humidity_3pm AS DOUBLE) AS x2
  FROM obs
  WHERE temp_3pm IS NOT NULL AND NOT isnan(temp_3pm)
    AND max_temp IS NOT NULL AND NOT isnan(max_temp)
    AND humidity_3pm IS NOT NULL
), moments AS (
  SELECT var_pop(x1) AS v1, var_pop(x2) AS v2, covar_pop(x1, x2) AS c12,
         covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y, var_pop(y) AS vy,
         avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
  FROM rows_used
), system AS (
  SELECT *, v1 * (1 + 0.001 / vy) AS a11, v2 * (1 + 0.001 / vy) AS a22 FROM moments
), solved AS (
  SELECT *,
         (c1y * a22 - c12 * c2y) / (a11 * a22 - c12 * c12) AS w1,
         (a11 * c2y - c12 * c1y) / (a11 * a22 - c12 * c12) AS w2
  FROM system
)
SELECT 'intercept' AS term, my - w1 * m1 - w2 * m2 AS coefficient FROM solved
UNION ALL
SELECT 'max_temp', w1 FROM solved
UNION ALL
SELECT 'humidity_3pm', w2 FROM solved
