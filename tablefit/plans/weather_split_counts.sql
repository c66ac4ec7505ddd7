-- Distinct observation ids in each part of the keyed split; both parts always appear.
WITH parts AS (
  SELECT CASE WHEN ('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 70 THEN 'holdout' ELSE 'train' END AS part
  FROM (SELECT DISTINCT obs_id FROM weather_obs)
)
SELECT p.part, count(parts.part) AS "rows"
FROM (VALUES ('train'), ('holdout')) AS p(part)
LEFT JOIN parts ON parts.part = p.part
GROUP BY p.part
