-- pop1: current cells, labels unchanged, zero counts as 2, rescaled to the control total.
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
