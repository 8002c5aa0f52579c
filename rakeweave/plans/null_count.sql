-- Null count of every column of every cross-tab.
SELECT 'age_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_sex_counts
UNION ALL SELECT 'age_sex_counts' AS table_name, 'age' AS column_name, (count(*) - count(age))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_sex_counts
UNION ALL SELECT 'age_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_sex_counts
UNION ALL SELECT 'age_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_sex_counts
UNION ALL SELECT 'age_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_sex_counts
UNION ALL SELECT 'age_residence_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_residence_counts
UNION ALL SELECT 'age_residence_counts' AS table_name, 'age' AS column_name, (count(*) - count(age))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_residence_counts
UNION ALL SELECT 'age_residence_counts' AS table_name, 'usual_residence' AS column_name, (count(*) - count(usual_residence))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_residence_counts
UNION ALL SELECT 'age_residence_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_residence_counts
UNION ALL SELECT 'age_residence_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_residence_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'age' AS column_name, (count(*) - count(age))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'needs_assistance' AS column_name, (count(*) - count(needs_assistance))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age_assist_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'age5yr' AS column_name, (count(*) - count(age5yr))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'indigenous' AS column_name, (count(*) - count(indigenous))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM age5_indig_sex_counts
UNION ALL SELECT 'english_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM english_sex_counts
UNION ALL SELECT 'english_sex_counts' AS table_name, 'only_english' AS column_name, (count(*) - count(only_english))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM english_sex_counts
UNION ALL SELECT 'english_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM english_sex_counts
UNION ALL SELECT 'english_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM english_sex_counts
UNION ALL SELECT 'english_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM english_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'religion' AS column_name, (count(*) - count(religion))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'denomination' AS column_name, (count(*) - count(denomination))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'religion_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM religion_sex_counts
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM bornaust_sex_counts
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, 'born_aust' AS column_name, (count(*) - count(born_aust))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM bornaust_sex_counts
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM bornaust_sex_counts
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM bornaust_sex_counts
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM bornaust_sex_counts
UNION ALL SELECT 'citizen_sex_counts' AS table_name, 'area_code' AS column_name, (count(*) - count(area_code))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM citizen_sex_counts
UNION ALL SELECT 'citizen_sex_counts' AS table_name, 'aust_citizen' AS column_name, (count(*) - count(aust_citizen))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM citizen_sex_counts
UNION ALL SELECT 'citizen_sex_counts' AS table_name, 'sex' AS column_name, (count(*) - count(sex))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM citizen_sex_counts
UNION ALL SELECT 'citizen_sex_counts' AS table_name, 'persons' AS column_name, (count(*) - count(persons))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM citizen_sex_counts
UNION ALL SELECT 'citizen_sex_counts' AS table_name, 'extracted_at' AS column_name, (count(*) - count(extracted_at))::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM citizen_sex_counts
