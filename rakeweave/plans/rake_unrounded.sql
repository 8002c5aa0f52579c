-- Two sweeps over pop2 to pop8 with no rounding and no stop test.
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
s0 AS (
  SELECT a.area_code, a.age04514, a.needs_assistance, a.sex, a.age5yr, a.indigenous,
         b.only_english, c.religion, c.denomination, d.born_aust, e.aust_citizen, 1.0::DOUBLE AS persons
  FROM partial a
  FULL JOIN p4 b ON a.area_code = b.area_code AND a.sex = b.sex
  FULL JOIN p5 c ON a.area_code = c.area_code AND a.sex = c.sex
  FULL JOIN p6 d ON a.area_code = d.area_code AND a.sex = d.sex
  FULL JOIN p7 e ON a.area_code = e.area_code AND a.sex = e.sex
),
m2 AS (
  SELECT area_code, age04514, needs_assistance, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, age AS age04514, CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available' WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex)
),
m3 AS (
  SELECT area_code, age5yr, indigenous, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, age5yr, CASE WHEN indigenous IS NULL THEN 'Unknown or not available' WHEN indigenous THEN 'TRUE' ELSE 'FALSE' END AS indigenous, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex)
),
m4 AS (
  SELECT area_code, only_english, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, CASE WHEN only_english IS NULL THEN 'Unknown or not available' WHEN only_english THEN 'TRUE' ELSE 'FALSE' END AS only_english, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM english_sex_counts GROUP BY area_code, only_english, sex)
),
m5 AS (
  SELECT area_code, religion, denomination, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, religion, coalesce(denomination, 'Unknown or not available') AS denomination, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex)
),
m6 AS (
  SELECT area_code, born_aust, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, CASE WHEN born_aust IS NULL THEN 'Unknown or not available' WHEN born_aust THEN 'TRUE' ELSE 'FALSE' END AS born_aust, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex)
),
m7 AS (
  SELECT area_code, aust_citizen, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT area_code, CASE WHEN aust_citizen IS NULL THEN 'Unknown or not available' WHEN aust_citizen THEN 'TRUE' ELSE 'FALSE' END AS aust_citizen, sex, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f
        FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex)
),
m8 AS (
  SELECT aust_citizen, indigenous, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / sum(f) OVER ()) AS freq
  FROM (SELECT aust_citizen, indigenous, CASE WHEN freq = 0 THEN 3.0 ELSE freq END AS f FROM national_citizen_indig)
),
xa AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM s0 c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
xb AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xa c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
xc AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xb c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
xd AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xc c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
xe AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xd c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
xf AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xe c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
xg AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xf c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
ya AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM xg c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
yb AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM ya c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
yc AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM yb c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
yd AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM yc c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
ye AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM yd c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
yf AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM ye c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
yg AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM yf c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
)
SELECT * FROM yg
