-- after shared/raking.sql
-- Fitted total beside target for every group of every margin pop2 to pop8.
SELECT margin, grp, target, fitted, fitted - target AS diff FROM (
  SELECT 'pop2' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.age04514, ''), coalesce(m.needs_assistance, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m2 m LEFT JOIN (SELECT area_code, age04514, needs_assistance, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.age04514 = f.age04514 AND m.needs_assistance = f.needs_assistance AND m.sex = f.sex
  UNION ALL
  SELECT 'pop3' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.age5yr, ''), coalesce(m.indigenous, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m3 m LEFT JOIN (SELECT area_code, age5yr, indigenous, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.age5yr = f.age5yr AND m.indigenous = f.indigenous AND m.sex = f.sex
  UNION ALL
  SELECT 'pop4' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.only_english, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m4 m LEFT JOIN (SELECT area_code, only_english, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.only_english = f.only_english AND m.sex = f.sex
  UNION ALL
  SELECT 'pop5' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.religion, ''), coalesce(m.denomination, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m5 m LEFT JOIN (SELECT area_code, religion, denomination, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.religion = f.religion AND m.denomination = f.denomination AND m.sex = f.sex
  UNION ALL
  SELECT 'pop6' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.born_aust, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m6 m LEFT JOIN (SELECT area_code, born_aust, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.born_aust = f.born_aust AND m.sex = f.sex
  UNION ALL
  SELECT 'pop7' AS margin, concat_ws('|', coalesce(m.area_code, ''), coalesce(m.aust_citizen, ''), coalesce(m.sex, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m7 m LEFT JOIN (SELECT area_code, aust_citizen, sex, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.area_code = f.area_code AND m.aust_citizen = f.aust_citizen AND m.sex = f.sex
  UNION ALL
  SELECT 'pop8' AS margin, concat_ws('|', coalesce(m.aust_citizen, ''), coalesce(m.indigenous, '')) AS grp, m.freq AS target, coalesce(f.s, 0.0) AS fitted
  FROM m8 m LEFT JOIN (SELECT aust_citizen, indigenous, sum(persons) AS s FROM fitted GROUP BY ALL) f ON m.aust_citizen = f.aust_citizen AND m.indigenous = f.indigenous
)
