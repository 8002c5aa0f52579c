-- pop8: the national table, zero counts as 3, rescaled to the areas' control total.
WITH lab AS (
  SELECT aust_citizen, indigenous, CASE WHEN freq = 0 THEN 3.0 ELSE freq END AS f
  FROM national_citizen_indig
)
SELECT aust_citizen, indigenous, f * ((SELECT sum(persons)::DOUBLE FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)) / (SELECT sum(f) FROM lab)) AS freq
FROM lab
