-- Current cells and exact zeros per margin cross-tab.
SELECT 'age_residence_counts' AS table_name, count(*)::BIGINT AS n_cells, count(*) FILTER (WHERE persons = 0)::BIGINT AS n_zero FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_residence_counts GROUP BY area_code, age, usual_residence)
UNION ALL SELECT 'age_assist_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex)
UNION ALL SELECT 'age5_indig_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex)
UNION ALL SELECT 'english_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM english_sex_counts GROUP BY area_code, only_english, sex)
UNION ALL SELECT 'religion_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex)
UNION ALL SELECT 'bornaust_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex)
UNION ALL SELECT 'citizen_sex_counts', count(*), count(*) FILTER (WHERE persons = 0) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex)
