-- pop2: current cells, flags as text, zero counts as 2, one factor to the control total.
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
