-- Rows and total of each prepared margin pop1 to pop8.
SELECT 'pop1' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, age, usual_residence, arg_max(persons, extracted_at) AS persons
  FROM age_residence_counts GROUP BY area_code, age, usual_residence
), lab AS (
  SELECT area_code, age AS age014, usual_residence,
         CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, age014, usual_residence, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop2' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, age, needs_assistance, sex, arg_max(persons, extracted_at) AS persons
  FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex
), lab AS (
  SELECT area_code, age AS age04514,
         CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available'
              WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, age04514, needs_assistance, sex,
       f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop3' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, age5yr, indigenous, sex, arg_max(persons, extracted_at) AS persons
  FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex
), lab AS (
  SELECT area_code, age5yr,
         CASE WHEN indigenous IS NULL THEN 'Unknown or not available'
              WHEN indigenous THEN 'TRUE' ELSE 'FALSE' END AS indigenous,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, age5yr, indigenous, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop4' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, only_english, sex, arg_max(persons, extracted_at) AS persons
  FROM english_sex_counts GROUP BY area_code, only_english, sex
), lab AS (
  SELECT area_code,
         CASE WHEN only_english IS NULL THEN 'Unknown or not available'
              WHEN only_english THEN 'TRUE' ELSE 'FALSE' END AS only_english,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, only_english, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop5' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, religion, denomination, sex, arg_max(persons, extracted_at) AS persons
  FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex
), lab AS (
  SELECT area_code, religion, coalesce(denomination, 'Unknown or not available') AS denomination,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, religion, denomination, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop6' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, born_aust, sex, arg_max(persons, extracted_at) AS persons
  FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex
), lab AS (
  SELECT area_code,
         CASE WHEN born_aust IS NULL THEN 'Unknown or not available'
              WHEN born_aust THEN 'TRUE' ELSE 'FALSE' END AS born_aust,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, born_aust, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop7' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH cur AS (
  SELECT area_code, aust_citizen, sex, arg_max(persons, extracted_at) AS persons
  FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex
), lab AS (
  SELECT area_code,
         CASE WHEN aust_citizen IS NULL THEN 'Unknown or not available'
              WHEN aust_citizen THEN 'TRUE' ELSE 'FALSE' END AS aust_citizen,
         sex, CASE WHEN persons = 0 THEN 2.0 ELSE persons::DOUBLE END AS f
  FROM cur
)
SELECT area_code, aust_citizen, sex, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
UNION ALL
SELECT 'pop8' AS margin, count(*)::BIGINT AS n_rows, sum(freq) AS freq_total FROM (
WITH lab AS (
  SELECT aust_citizen, indigenous, CASE WHEN freq = 0 THEN 3.0 ELSE freq END AS f
  FROM national_citizen_indig
)
SELECT aust_citizen, indigenous, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
)
