-- Part of each distinct observation id: holdout when its md5 bucket is 70 or more.
SELECT obs_id,
       CASE WHEN ('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 100 >= 70 THEN 'holdout' ELSE 'train' END AS part
FROM (SELECT DISTINCT obs_id FROM weather_obs)
