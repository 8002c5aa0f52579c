-- Assistance groups paired with Indigenous-status groups of the same area and sex.
WITH a AS (SELECT DISTINCT area_code, sex, age AS age04514, CASE WHEN needs_assistance IS NULL THEN 'Unknown or not available' WHEN needs_assistance THEN 'TRUE' ELSE 'FALSE' END AS needs_assistance FROM age_assist_sex_counts),
b AS (SELECT DISTINCT area_code, sex, age5yr, CASE WHEN indigenous IS NULL THEN 'Unknown or not available' WHEN indigenous THEN 'TRUE' ELSE 'FALSE' END AS indigenous FROM age5_indig_sex_counts)
SELECT coalesce(a.area_code, b.area_code) AS area_code, coalesce(a.sex, b.sex) AS sex,
       a.age04514, a.needs_assistance, b.age5yr, b.indigenous
FROM a FULL JOIN b ON a.area_code IS NOT DISTINCT FROM b.area_code AND a.sex IS NOT DISTINCT FROM b.sex
