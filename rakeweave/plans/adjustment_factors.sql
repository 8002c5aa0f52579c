-- Seed group totals by pop2's keys beside the pop2 targets.
WITH p2 AS (SELECT DISTINCT area_code, sex, age AS age04514, CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available' WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance FROM age_assist_sex_counts),
p3 AS (SELECT DISTINCT area_code, sex, age5yr, CASE WHEN indigenous IS NULL THEN 'Unknown or not available' WHEN indigenous THEN 'TRUE' ELSE 'FALSE' END AS indigenous FROM age5_indig_sex_counts),
cw AS (SELECT DISTINCT CASE WHEN age > -1 AND age <= 4 THEN '0-4' WHEN age > 4 AND age <= 14 THEN '5-14' WHEN age > 14 AND age <= 19 THEN '15-19' WHEN age > 19 AND age <= 24 THEN '20-24' WHEN age > 24 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44' WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 AND age <= 74 THEN '65-74' WHEN age > 74 AND age <= 84 THEN '75-84' WHEN age > 84 AND age <= 200 THEN '85+' END AS age04514, CASE WHEN age > -1 AND age <= 4 THEN '0-4' WHEN age > 4 AND age <= 9 THEN '5-9' WHEN age > 9 AND age <= 14 THEN '10-14' WHEN age > 14 AND age <= 19 THEN '15-19' WHEN age > 19 AND age <= 24 THEN '20-24' WHEN age > 24 AND age <= 29 THEN '25-29' WHEN age > 29 AND age <= 34 THEN '30-34' WHEN age > 34 AND age <= 39 THEN '35-39' WHEN age > 39 AND age <= 44 THEN '40-44' WHEN age > 44 AND age <= 49 THEN '45-49' WHEN age > 49 AND age <= 54 THEN '50-54' WHEN age > 54 AND age <= 59 THEN '55-59' WHEN age > 59 AND age <= 64 THEN '60-64' WHEN age > 64 AND age <= 200 THEN '65+' END AS age5yr FROM (SELECT range::INT AS age FROM range(0, 101))),
partial AS (
  SELECT coalesce(a.area_code, b.area_code) AS area_code, a.age04514, a.needs_assistance,
         coalesce(a.sex, b.sex) AS sex, b.age5yr, b.indigenous
  FROM p2 a FULL JOIN p3 b ON a.area_code IS NOT DISTINCT FROM b.area_code AND a.sex IS NOT DISTINCT FROM b.sex
  WHERE (a.age04514, b.age5yr) IN (SELECT (age04514, age5yr) FROM cw)
),
p4 AS (SELECT DISTINCT area_code, sex, CASE WHEN only_english IS NULL THEN 'Unknown or not available' WHEN only_english THEN 'TRUE' ELSE 'FALSE' END AS only_english FROM english_sex_counts),
p5 AS (SELECT DISTINCT area_code, sex, religion, coalesce(denomination, 'Unknown or not available') AS denomination FROM religion_sex_counts),
p6 AS (SELECT DISTINCT area_code, sex, CASE WHEN born_aust IS NULL THEN 'Unknown or not available' WHEN born_aust THEN 'TRUE' ELSE 'FALSE' END AS born_aust FROM bornaust_sex_counts),
p7 AS (SELECT DISTINCT area_code, sex, CASE WHEN aust_citizen IS NULL THEN 'Unknown or not available' WHEN aust_citizen THEN 'TRUE' ELSE 'FALSE' END AS aust_citizen FROM citizen_sex_counts),
seed AS (
  SELECT a.area_code, a.age04514, a.needs_assistance, a.sex, a.age5yr, a.indigenous,
         b.only_english, c.religion, c.denomination, d.born_aust, e.aust_citizen, 1.0::DOUBLE AS persons
  FROM partial a
  FULL JOIN p4 b ON a.area_code = b.area_code AND a.sex = b.sex
  FULL JOIN p5 c ON a.area_code = c.area_code AND a.sex = c.sex
  FULL JOIN p6 d ON a.area_code = d.area_code AND a.sex = d.sex
  FULL JOIN p7 e ON a.area_code = e.area_code AND a.sex = e.sex
), pop2 AS (
  SELECT area_code, age04514, needs_assistance, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, age AS age04514, CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available' WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance, sex,
               CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex)
),
s AS (SELECT area_code, age04514, needs_assistance, sex, sum(persons) AS current FROM seed GROUP BY ALL)
SELECT s.area_code, s.age04514, s.needs_assistance, s.sex, s.current, p.freq AS target,
       CASE WHEN s.current = 0 THEN NULL ELSE p.freq / s.current END AS adj
FROM s JOIN pop2 p ON s.area_code = p.area_code AND s.age04514 = p.age04514 AND s.needs_assistance = p.needs_assistance AND s.sex = p.sex
