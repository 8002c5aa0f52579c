-- Current religion cells with denomination replaced by its id.
WITH cur AS (SELECT area_code, religion, denomination, sex, arg_max(persons, extracted_at) AS persons, max(extracted_at) AS extracted_at
             FROM religion_sex_counts GROUP BY area_code, religion, denomination, sex),
l AS (SELECT DISTINCT coalesce(denomination, 'Unknown or not applicable') AS denomination FROM cur),
d AS (SELECT denomination, (row_number() OVER (ORDER BY denomination = 'Unknown or not applicable', denomination))::INT AS denomination_id FROM l)
SELECT c.area_code, c.religion, c.sex, c.persons, c.extracted_at, d.denomination_id
FROM cur c JOIN d ON coalesce(c.denomination, 'Unknown or not applicable') = d.denomination
