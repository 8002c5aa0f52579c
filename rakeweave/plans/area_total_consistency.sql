-- Each area's current total in every cross-tab and their spread.
WITH t AS (
  SELECT 'age_sex' AS t, area_code, sum(p) AS total FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM age_sex_counts GROUP BY area_code, age, sex) GROUP BY ALL
  UNION ALL SELECT 'age_residence', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM age_residence_counts GROUP BY area_code, age, usual_residence) GROUP BY ALL
  UNION ALL SELECT 'age_assist_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex) GROUP BY ALL
  UNION ALL SELECT 'age5_indig_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex) GROUP BY ALL
  UNION ALL SELECT 'english_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM english_sex_counts GROUP BY area_code, only_english, sex) GROUP BY ALL
  UNION ALL SELECT 'religion_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex) GROUP BY ALL
  UNION ALL SELECT 'bornaust_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM bornaust_sex_counts GROUP BY area_code, born_aust, sex) GROUP BY ALL
  UNION ALL SELECT 'citizen_sex', area_code, sum(p) FROM (SELECT area_code, arg_max(persons, extracted_at) AS p FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex) GROUP BY ALL
), w AS (
  SELECT area_code,
    max(total) FILTER (WHERE t = 'age_sex') AS total_age_sex,
    max(total) FILTER (WHERE t = 'age_residence') AS total_age_residence,
    max(total) FILTER (WHERE t = 'age_assist_sex') AS total_age_assist_sex,
    max(total) FILTER (WHERE t = 'age5_indig_sex') AS total_age5_indig_sex,
    max(total) FILTER (WHERE t = 'english_sex') AS total_english_sex,
    max(total) FILTER (WHERE t = 'religion_sex') AS total_religion_sex,
    max(total) FILTER (WHERE t = 'bornaust_sex') AS total_bornaust_sex,
    max(total) FILTER (WHERE t = 'citizen_sex') AS total_citizen_sex,
    (max(total) - min(total)) AS spread
  FROM t GROUP BY area_code
)
SELECT area_code, total_age_sex::BIGINT AS total_age_sex, total_age_residence::BIGINT AS total_age_residence,
       total_age_assist_sex::BIGINT AS total_age_assist_sex, total_age5_indig_sex::BIGINT AS total_age5_indig_sex,
       total_english_sex::BIGINT AS total_english_sex, total_religion_sex::BIGINT AS total_religion_sex,
       total_bornaust_sex::BIGINT AS total_bornaust_sex, total_citizen_sex::BIGINT AS total_citizen_sex, spread::BIGINT AS spread
FROM w
