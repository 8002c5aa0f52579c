-- after shared/raking.sql
-- Fitted persons by area, religion and citizenship.
SELECT area_code, religion, aust_citizen, sum(persons) AS persons FROM fitted GROUP BY ALL
