-- National citizenship totals beside the area margin's, on one control total.
WITH t AS (SELECT sum(persons)::DOUBLE AS total FROM (SELECT arg_max(persons, extracted_at) AS persons FROM age_sex_counts GROUP BY area_code, age, sex)),
c7 AS (SELECT CASE WHEN aust_citizen IS NULL THEN 'Unknown or not available' WHEN aust_citizen THEN 'TRUE' ELSE 'FALSE' END AS aust_citizen, CASE WHEN arg_max(persons, extracted_at) = 0 THEN 2.0 ELSE arg_max(persons, extracted_at)::DOUBLE END AS f FROM citizen_sex_counts GROUP BY area_code, aust_citizen, sex),
p7 AS (SELECT aust_citizen, f * ((SELECT total FROM t) / sum(f) OVER ()) AS freq FROM c7),
c8 AS (SELECT aust_citizen, CASE WHEN freq = 0 THEN 3.0 ELSE freq END AS f FROM national_citizen_indig),
p8 AS (SELECT aust_citizen, f * ((SELECT total FROM t) / sum(f) OVER ()) AS freq FROM c8),
a AS (SELECT aust_citizen, sum(freq) AS area_total FROM p7 GROUP BY ALL),
n AS (SELECT aust_citizen, sum(freq) AS national_total FROM p8 GROUP BY ALL)
SELECT coalesce(a.aust_citizen, n.aust_citizen) AS aust_citizen, coalesce(area_total, 0.0) AS area_total,
       coalesce(national_total, 0.0) AS national_total, coalesce(national_total, 0.0) - coalesce(area_total, 0.0) AS gap
FROM a FULL JOIN n ON a.aust_citizen = n.aust_citizen
