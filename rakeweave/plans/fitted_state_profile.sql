-- after shared/raking.sql
-- Fitted persons by state, sex and five-year band, with the Indigenous part.
SELECT substr(area_code, 1, 1) AS state, sex, age5yr, sum(persons) AS persons, sum(CASE WHEN indigenous = 'TRUE' THEN persons ELSE 0.0 END) AS indigenous_persons FROM fitted GROUP BY ALL
