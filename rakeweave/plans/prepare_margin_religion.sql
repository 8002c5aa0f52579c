-- pop5: current cells, a missing denomination labelled, zero counts as 2, rescaled.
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
