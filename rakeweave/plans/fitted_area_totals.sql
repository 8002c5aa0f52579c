-- after shared/raking.sql
-- Fitted persons and zero cells per area and sex, beside the published age-by-sex count.
SELECT f.area_code, f.sex, f.fitted, f.zero_cells, p.published FROM (SELECT area_code, sex, sum(persons) AS fitted, count(*) FILTER (WHERE persons = 0)::BIGINT AS zero_cells FROM fitted GROUP BY ALL) f LEFT JOIN (SELECT area_code, sex, sum(persons)::BIGINT AS published FROM (SELECT area_code, sex, arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex) GROUP BY ALL) p ON f.area_code = p.area_code AND f.sex = p.sex
