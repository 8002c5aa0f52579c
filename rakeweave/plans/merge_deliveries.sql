-- Current age-by-sex cells: the newest extract of every cell key.
SELECT area_code, age, sex, arg_max(persons, extracted_at) AS persons, max(extracted_at) AS extracted_at
FROM age_sex_counts GROUP BY area_code, age, sex
