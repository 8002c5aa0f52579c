-- Current cells with the age band replaced by its place among the published bands.
WITH cur AS (SELECT area_code, age5yr, indigenous, sex, arg_max(persons, extracted_at) AS persons, max(extracted_at) AS extracted_at
             FROM age5_indig_sex_counts GROUP BY area_code, age5yr, indigenous, sex)
SELECT area_code, indigenous, sex, persons, extracted_at,
       coalesce(nullif(list_position(['0-4', '5-9', '10-14', '15-19', '20-24', '25-29', '30-34', '35-39', '40-44', '45-49',
                                      '50-54', '55-59', '60-64', '65+'], age5yr), 0), 15)::INT AS age5yr_id
FROM cur
