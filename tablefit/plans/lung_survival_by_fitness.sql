-- Kaplan-Meier survival of lung patients by fitness score, from all pairs of a day of death and a patient.
WITH fields AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM delimited_lines
  WHERE starts_with(file_name, 'clinic/lung-')
), patients AS (
  SELECT TRY_CAST(trim(f[1]) AS INTEGER) AS status, TRY_CAST(trim(f[3]) AS INTEGER) AS days, TRY_CAST(trim(f[6]) AS INTEGER) AS ecog
  FROM fields
  WHERE regexp_full_match(trim(f[1]), '[0-9]+') AND regexp_full_match(trim(f[3]), '[0-9]+') AND regexp_full_match(trim(f[6]), '[0-9]+')
), deaths AS (
  SELECT d.ecog, d.days,
         (SELECT count(*) FROM patients p WHERE p.status IN (1, 2) AND p.ecog = d.ecog AND p.days >= d.days) AS at_risk,
         count(*) AS died
  FROM patients d
  WHERE d.status = 2
  GROUP BY d.ecog, d.days
)
SELECT a.ecog, a.days, a.at_risk, a.died, product(1 - b.died / b.at_risk) AS survival
FROM deaths a
JOIN deaths b ON b.ecog = a.ecog AND b.days <= a.days
GROUP BY ALL
