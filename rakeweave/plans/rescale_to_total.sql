-- Current citizenship cells scaled by T / S, labels untouched.
WITH cur AS (
  SELECT area_code, aust_citizen, sex, arg_max(persons, extracted_at) AS persons
  FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex
)
SELECT area_code, aust_citizen, sex, persons,
       persons::DOUBLE * (SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(persons)::DOUBLE FROM cur) AS scaled
FROM cur
