-- pop3: current cells, Indigenous status as text, zero counts as 2, rescaled to the control total.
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
