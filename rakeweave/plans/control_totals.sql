-- Per cross-tab: current total, total as delivered, current cells.
WITH c AS (
  SELECT 'age_sex_counts' AS table_name, sum(persons) AS persons_total, count(*) AS n_cells FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)
  UNION ALL SELECT 'age_residence_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_residence_counts GROUP BY area_code, age, usual_residence)
  UNION ALL SELECT 'age_assist_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex)
  UNION ALL SELECT 'age5_indig_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex)
  UNION ALL SELECT 'english_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM english_sex_counts GROUP BY area_code, only_english, sex)
  UNION ALL SELECT 'religion_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex)
  UNION ALL SELECT 'bornaust_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex)
  UNION ALL SELECT 'citizen_sex_counts', sum(persons), count(*) FROM (SELECT arg_max(persons, extracted_at) AS persons FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex)
), r AS (
  SELECT 'age_sex_counts' AS table_name, sum(persons) AS raw_total FROM age_sex_counts
  UNION ALL SELECT 'age_residence_counts', sum(persons) FROM age_residence_counts
  UNION ALL SELECT 'age_assist_sex_counts', sum(persons) FROM age_assist_sex_counts
  UNION ALL SELECT 'age5_indig_sex_counts', sum(persons) FROM age5_indig_sex_counts
  UNION ALL SELECT 'english_sex_counts', sum(persons) FROM english_sex_counts
  UNION ALL SELECT 'religion_sex_counts', sum(persons) FROM religion_sex_counts
  UNION ALL SELECT 'bornaust_sex_counts', sum(persons) FROM bornaust_sex_counts
  UNION ALL SELECT 'citizen_sex_counts', sum(persons) FROM citizen_sex_counts
)
SELECT c.table_name, c.persons_total::BIGINT AS persons_total, r.raw_total::BIGINT AS raw_total, c.n_cells::BIGINT AS n_cells
FROM c JOIN r USING (table_name)
