-- Extracts, rows and exact repeats per table and area, as delivered.
SELECT 'age_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM age_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'age_residence_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM age_residence_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'age_assist_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM age_assist_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'age5_indig_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM age5_indig_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'english_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM english_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'religion_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM religion_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'bornaust_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM bornaust_sex_counts GROUP BY ALL) GROUP BY area_code
UNION ALL SELECT 'citizen_sex_counts' AS table_name, area_code, count(DISTINCT extracted_at)::BIGINT AS n_extracts, sum(c)::BIGINT AS n_rows, (sum(c) - count(*))::BIGINT AS n_repeats, min(extracted_at) AS first_extract, max(extracted_at) AS last_extract FROM (SELECT *, count(*) AS c FROM citizen_sex_counts GROUP BY ALL) GROUP BY area_code
