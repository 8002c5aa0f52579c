-- Cells with two or more extracts: the latest count beside the one before it.
WITH d AS (SELECT DISTINCT area_code, age, needs_assistance, sex, extracted_at, persons FROM age_assist_sex_counts),
r AS (SELECT *, row_number() OVER (PARTITION BY area_code, age, needs_assistance, sex ORDER BY extracted_at DESC) AS rn FROM d)
SELECT l.area_code, l.age, l.needs_assistance, l.sex, l.persons, l.extracted_at,
       p.persons AS previous_persons, p.extracted_at AS previous_extracted_at, l.persons <> p.persons AS changed
FROM r l JOIN r p ON l.area_code IS NOT DISTINCT FROM p.area_code AND l.age IS NOT DISTINCT FROM p.age
  AND l.needs_assistance IS NOT DISTINCT FROM p.needs_assistance AND l.sex IS NOT DISTINCT FROM p.sex
WHERE l.rn = 1 AND p.rn = 2
