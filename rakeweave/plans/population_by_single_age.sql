-- after shared/raking.sql
-- Fitted persons by single age, shared out like the published persons of the area, sex and age.
SELECT c.area_code, c.sex, a.age::INT AS age, c.needs_assistance, c.indigenous,
       sum(c.persons * CASE WHEN c.total = 0 THEN 1.0 / c.n ELSE coalesce(p.persons, 0) / c.total END) AS persons
FROM (
  SELECT f.*, (SELECT count(*) FROM range(0, 101) r(age) WHERE r.age BETWEEN f.lo AND f.hi) AS n,
         (SELECT coalesce(sum(q.persons), 0)::DOUBLE FROM (SELECT area_code, sex, age, arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY ALL) q
          WHERE q.area_code = f.area_code AND q.sex = f.sex AND q.age BETWEEN f.lo AND f.hi) AS total
  FROM (
    SELECT area_code, sex, needs_assistance, indigenous, sum(persons) AS persons,
           greatest(regexp_extract(age04514, '^\d+')::INT, regexp_extract(age5yr, '^\d+')::INT) AS lo,
           least(coalesce(try_cast(regexp_extract(age04514, '-(\d+)$', 1) AS INT), 100), coalesce(try_cast(regexp_extract(age5yr, '-(\d+)$', 1) AS INT), 100)) AS hi
    FROM fitted GROUP BY area_code, sex, needs_assistance, indigenous, age04514, age5yr
  ) f
) c
JOIN range(0, 101) a(age) ON a.age BETWEEN c.lo AND c.hi
LEFT JOIN (SELECT area_code, sex, age, arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY ALL) p
  ON p.area_code = c.area_code AND p.sex = c.sex AND p.age = a.age
GROUP BY ALL
