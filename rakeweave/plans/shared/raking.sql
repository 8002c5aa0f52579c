-- The fit itself: fitted holds the cells, log the mean absolute change of each sweep, r1 the first sweep,
-- m2 to m8 the margins. Queries that start with "-- after shared/raking.sql" continue from here.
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
r0 AS (SELECT *, persons AS prev FROM s0),
d0 AS (SELECT avg(freq) AS delta FROM m2),
w1_in AS (SELECT * EXCLUDE (prev), persons AS prev FROM r0),
w1a AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1_in c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
w1b AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1a c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
w1c AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1b c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
w1d AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1c c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
w1e AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1d c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
w1f AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1e c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
w1g AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w1f c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
r1 AS (SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous, only_english, religion, denomination, born_aust, aust_citizen, round(persons, 1) AS persons, prev FROM w1g),
d1 AS (SELECT avg(abs(persons - prev)) AS delta FROM r1),
w2_in AS (SELECT * EXCLUDE (prev), persons AS prev FROM r1),
w2a AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2_in c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
w2b AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2a c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
w2c AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2b c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
w2d AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2c c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
w2e AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2d c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
w2f AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2e c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
w2g AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w2f c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
r2 AS (SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous, only_english, religion, denomination, born_aust, aust_citizen, round(persons, 1) AS persons, prev FROM w2g),
d2 AS (SELECT avg(abs(persons - prev)) AS delta FROM r2),
w3_in AS (SELECT * EXCLUDE (prev), persons AS prev FROM r2),
w3a AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3_in c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
w3b AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3a c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
w3c AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3b c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
w3d AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3c c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
w3e AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3d c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
w3f AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3e c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
w3g AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w3f c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
r3 AS (SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous, only_english, religion, denomination, born_aust, aust_citizen, round(persons, 1) AS persons, prev FROM w3g),
d3 AS (SELECT avg(abs(persons - prev)) AS delta FROM r3),
w4_in AS (SELECT * EXCLUDE (prev), persons AS prev FROM r3),
w4a AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4_in c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
w4b AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4a c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
w4c AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4b c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
w4d AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4c c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
w4e AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4d c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
w4f AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4e c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
w4g AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w4f c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
r4 AS (SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous, only_english, religion, denomination, born_aust, aust_citizen, round(persons, 1) AS persons, prev FROM w4g),
d4 AS (SELECT avg(abs(persons - prev)) AS delta FROM r4),
w5_in AS (SELECT * EXCLUDE (prev), persons AS prev FROM r4),
w5a AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5_in c JOIN m2 m ON c.area_code = m.area_code AND c.age04514 = m.age04514 AND c.needs_assistance = m.needs_assistance AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age04514, c.needs_assistance, c.sex)
),
w5b AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5a c JOIN m3 m ON c.area_code = m.area_code AND c.age5yr = m.age5yr AND c.indigenous = m.indigenous AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.age5yr, c.indigenous, c.sex)
),
w5c AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5b c JOIN m4 m ON c.area_code = m.area_code AND c.only_english = m.only_english AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.only_english, c.sex)
),
w5d AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5c c JOIN m5 m ON c.area_code = m.area_code AND c.religion = m.religion AND c.denomination = m.denomination AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.religion, c.denomination, c.sex)
),
w5e AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5d c JOIN m6 m ON c.area_code = m.area_code AND c.born_aust = m.born_aust AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.born_aust, c.sex)
),
w5f AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5e c JOIN m7 m ON c.area_code = m.area_code AND c.aust_citizen = m.aust_citizen AND c.sex = m.sex
  WINDOW w AS (PARTITION BY c.area_code, c.aust_citizen, c.sex)
),
w5g AS (
  SELECT c.area_code, c.age04514, c.needs_assistance, c.sex, c.age5yr, c.indigenous, c.only_english, c.religion, c.denomination, c.born_aust, c.aust_citizen, c.prev,
         CASE WHEN sum(c.persons) OVER w = 0 THEN 0.0 ELSE c.persons * (m.freq / sum(c.persons) OVER w) END AS persons
  FROM w5f c JOIN m8 m ON c.aust_citizen = m.aust_citizen AND c.indigenous = m.indigenous
  WINDOW w AS (PARTITION BY c.aust_citizen, c.indigenous)
),
r5 AS (SELECT area_code, age04514, needs_assistance, sex, age5yr, indigenous, only_english, religion, denomination, born_aust, aust_citizen, round(persons, 1) AS persons, prev FROM w5g),
d5 AS (SELECT avg(abs(persons - prev)) AS delta FROM r5),
runs AS (
  SELECT (SELECT delta FROM d0) > 0.4 AS run1,
         least((SELECT delta FROM d0), (SELECT delta FROM d1)) > 0.4 AS run2,
         least((SELECT delta FROM d0), (SELECT delta FROM d1), (SELECT delta FROM d2)) > 0.4 AS run3,
         least((SELECT delta FROM d0), (SELECT delta FROM d1), (SELECT delta FROM d2), (SELECT delta FROM d3)) > 0.4 AS run4,
         least((SELECT delta FROM d0), (SELECT delta FROM d1), (SELECT delta FROM d2), (SELECT delta FROM d3), (SELECT delta FROM d4)) > 0.4 AS run5
),
ran AS (
  SELECT CASE WHEN NOT run1 THEN 0 WHEN NOT run2 THEN 1 WHEN NOT run3 THEN 2 WHEN NOT run4 THEN 3 WHEN NOT run5 THEN 4 ELSE 5 END AS n FROM runs
),
fitted AS (
  SELECT * EXCLUDE (prev) FROM r0 WHERE (SELECT n FROM ran) = 0
  UNION ALL SELECT * EXCLUDE (prev) FROM r1 WHERE (SELECT n FROM ran) = 1
  UNION ALL SELECT * EXCLUDE (prev) FROM r2 WHERE (SELECT n FROM ran) = 2
  UNION ALL SELECT * EXCLUDE (prev) FROM r3 WHERE (SELECT n FROM ran) = 3
  UNION ALL SELECT * EXCLUDE (prev) FROM r4 WHERE (SELECT n FROM ran) = 4
  UNION ALL SELECT * EXCLUDE (prev) FROM r5 WHERE (SELECT n FROM ran) = 5
),
log AS (
  SELECT s AS sweep, d AS delta FROM (
    SELECT 0 AS s, (SELECT delta FROM d0) AS d UNION ALL SELECT 1, (SELECT delta FROM d1)
    UNION ALL SELECT 2, (SELECT delta FROM d2) UNION ALL SELECT 3, (SELECT delta FROM d3)
    UNION ALL SELECT 4, (SELECT delta FROM d4) UNION ALL SELECT 5, (SELECT delta FROM d5)
  ) WHERE s <= (SELECT n FROM ran)
)
