-- Current cells of english_sex_counts, the flag as text, zero counts as 2, rescaled to the control total.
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
