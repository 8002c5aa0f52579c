-- Current cells of citizen_sex_counts, the flag as text, zero counts as 2, rescaled to the control total.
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
