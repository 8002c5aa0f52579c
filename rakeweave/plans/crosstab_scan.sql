-- The cross-tab as stored, in declared column order.
SELECT area_code, age5yr, indigenous, sex, persons, extracted_at FROM age5_indig_sex_counts
