-- Bad age-by-assistance rows with the first failed check.
SELECT * FROM (
  SELECT area_code, age, needs_assistance, sex, persons, extracted_at,
    CASE WHEN area_code IS NULL OR NOT regexp_full_match(area_code, '[0-9]{11}') THEN 'area_code'
         WHEN age IS NULL OR age NOT IN ('0-4', '5-14', '15-19', '20-24', '25-34', '35-44', '45-54', '55-64', '65-74', '75-84', '85+') THEN 'age'
         WHEN sex IS NULL OR sex NOT IN ('Male', 'Female') THEN 'sex'
         WHEN persons IS NULL OR persons < 0 THEN 'persons'
         WHEN extracted_at IS NULL THEN 'extracted_at' END AS reason
  FROM age_assist_sex_counts
) WHERE reason IS NOT NULL
