-- Current persons and areas per state per cross-tab.
WITH cur AS (
  SELECT 'age_sex_counts' AS table_name, area_code, arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex
  UNION ALL SELECT 'age_residence_counts', area_code, arg_max(persons, extracted_at) FROM age_residence_counts GROUP BY area_code, age, usual_residence
  UNION ALL SELECT 'age_assist_sex_counts', area_code, arg_max(persons, extracted_at) FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex
  UNION ALL SELECT 'age5_indig_sex_counts', area_code, arg_max(persons, extracted_at) FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex
  UNION ALL SELECT 'english_sex_counts', area_code, arg_max(persons, extracted_at) FROM english_sex_counts GROUP BY area_code, only_english, sex
  UNION ALL SELECT 'religion_sex_counts', area_code, arg_max(persons, extracted_at) FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex
  UNION ALL SELECT 'bornaust_sex_counts', area_code, arg_max(persons, extracted_at) FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex
  UNION ALL SELECT 'citizen_sex_counts', area_code, arg_max(persons, extracted_at) FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex
)
SELECT table_name, substr(area_code, 1, 1) AS state, sum(persons)::BIGINT AS persons, count(DISTINCT area_code)::BIGINT AS n_areas
FROM cur GROUP BY table_name, state
