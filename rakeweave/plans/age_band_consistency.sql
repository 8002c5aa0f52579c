-- Banded age-by-sex totals beside age-by-assistance totals.
WITH s AS (SELECT area_code, age, sex, arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex),
b AS (SELECT area_code, CASE WHEN age > -1 AND age <= 4 THEN '0-4' WHEN age > 4 AND age <= 14 THEN '5-14' WHEN age > 14 AND age <= 19 THEN '15-19' WHEN age > 19 AND age <= 24 THEN '20-24' WHEN age > 24 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44' WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 AND age <= 74 THEN '65-74' WHEN age > 74 AND age <= 84 THEN '75-84' WHEN age > 84 AND age <= 200 THEN '85+' END AS age04514, sex, sum(persons) AS banded FROM s GROUP BY ALL),
a0 AS (SELECT area_code, age, needs_assistance, sex, arg_max(persons, extracted_at) AS persons FROM age_assist_sex_counts GROUP BY area_code, age, needs_assistance, sex),
a AS (SELECT area_code, age AS age04514, sex, sum(persons) AS assist FROM a0 GROUP BY ALL)
SELECT coalesce(b.area_code, a.area_code) AS area_code, coalesce(b.age04514, a.age04514) AS age04514,
       coalesce(b.sex, a.sex) AS sex, b.banded::BIGINT AS banded, a.assist::BIGINT AS assist, (a.assist - b.banded)::BIGINT AS diff
FROM b FULL JOIN a ON b.area_code IS NOT DISTINCT FROM a.area_code AND b.age04514 IS NOT DISTINCT FROM a.age04514 AND b.sex IS NOT DISTINCT FROM a.sex
