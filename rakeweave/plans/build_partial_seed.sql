-- Feasible combinations of the two age schemes within each area and sex.
WITH p2 AS (SELECT DISTINCT area_code, sex, age AS age04514, CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available' WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance FROM age_assist_sex_counts),
p3 AS (SELECT DISTINCT area_code, sex, age5yr, CASE WHEN indigenous IS NULL THEN 'Unknown or not available' WHEN indigenous THEN 'TRUE' ELSE 'FALSE' END AS indigenous FROM age5_indig_sex_counts),
cw AS (SELECT DISTINCT CASE WHEN age > -1 AND age <= 4 THEN '0-4' WHEN age > 4 AND age <= 14 THEN '5-14' WHEN age > 14 AND age <= 19 THEN '15-19' WHEN age > 19 AND age <= 24 THEN '20-24' WHEN age > 24 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44' WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 AND age <= 74 THEN '65-74' WHEN age > 74 AND age <= 84 THEN '75-84' WHEN age > 84 AND age <= 200 THEN '85+' END AS age04514, CASE WHEN age > -1 AND age <= 4 THEN '0-4' WHEN age > 4 AND age <= 9 THEN '5-9' WHEN age > 9 AND age <= 14 THEN '10-14' WHEN age > 14 AND age <= 19 THEN '15-19' WHEN age > 19 AND age <= 24 THEN '20-24' WHEN age > 24 AND age <= 29 THEN '25-29' WHEN age > 29 AND age <= 34 THEN '30-34' WHEN age > 34 AND age <= 39 THEN '35-39' WHEN age > 39 AND age <= 44 THEN '40-44' WHEN age > 44 AND age <= 49 THEN '45-49' WHEN age > 49 AND age <= 54 THEN '50-54' WHEN age > 54 AND age <= 59 THEN '55-59' WHEN age > 59 AND age <= 64 THEN '60-64' WHEN age > 64 AND age <= 200 THEN '65+' END AS age5yr FROM (SELECT range::INT AS age FROM range(0, 101))),
partial AS (
  SELECT coalesce(a.area_code, b.area_code) AS area_code, a.age04514, a.needs_assistance,
         coalesce(a.sex, b.sex) AS sex, b.age5yr, b.indigenous
  FROM p2 a FULL JOIN p3 b ON a.area_code IS NOT DISTINCT FROM b.area_code AND a.sex IS NOT DISTINCT FROM b.sex
  WHERE (a.age04514, b.age5yr) IN (SELECT (age04514, age5yr) FROM cw)
)
SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous FROM partial
