-- First six age-by-sex rows in a stable order.
SELECT * FROM age_sex_counts ORDER BY area_code, age, sex, extracted_at, persons LIMIT 6
