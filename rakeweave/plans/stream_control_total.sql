-- The control total and the number of current cells.
WITH cur AS (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)
SELECT sum(persons)::BIGINT AS total, count(*)::BIGINT AS n_cells FROM cur
