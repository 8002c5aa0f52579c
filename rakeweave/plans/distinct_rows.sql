-- Rows, distinct rows and distinct cell keys per cross-tab.
SELECT 'age_sex_counts' AS table_name, (SELECT count(*) FROM age_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM age_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, age, sex FROM age_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'age_residence_counts' AS table_name, (SELECT count(*) FROM age_residence_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM age_residence_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, age, usual_residence FROM age_residence_counts))::BIGINT AS n_cells
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, (SELECT count(*) FROM age_assist_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM age_assist_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, age, needs_assistance, sex FROM age_assist_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, (SELECT count(*) FROM age5_indig_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM age5_indig_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, age5yr, indigenous, sex FROM age5_indig_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'english_sex_counts' AS table_name, (SELECT count(*) FROM english_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM english_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, only_english, sex FROM english_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'religion_sex_counts' AS table_name, (SELECT count(*) FROM religion_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM religion_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, religion, denomination, sex FROM religion_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, (SELECT count(*) FROM bornaust_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bornaust_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, born_aust, sex FROM bornaust_sex_counts))::BIGINT AS n_cells
UNION ALL SELECT 'citizen_sex_counts' AS table_name, (SELECT count(*) FROM citizen_sex_counts)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM citizen_sex_counts))::BIGINT AS n_distinct, (SELECT count(*) FROM (SELECT DISTINCT area_code, aust_citizen, sex FROM citizen_sex_counts))::BIGINT AS n_cells
