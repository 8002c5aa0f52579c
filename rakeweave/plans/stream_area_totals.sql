-- Each area's total over its current cells and the newest extract among them.
WITH cur AS (SELECT area_code, arg_max(persons, extracted_at) AS persons, max(extracted_at) AS ts FROM age_sex_counts GROUP BY area_code, age, sex)
SELECT area_code, sum(persons)::BIGINT AS persons, max(ts) AS last_extract FROM cur GROUP BY area_code
