-- Every religion row with denomination replaced by its id (labels by bytes, unknown last).
WITH l AS (SELECT DISTINCT coalesce(denomination, 'Unknown or not applicable') AS denomination FROM religion_sex_counts),
d AS (SELECT denomination, (row_number() OVER (ORDER BY denomination = 'Unknown or not applicable', denomination))::INT AS denomination_id FROM l)
SELECT r.area_code, r.religion, r.sex, r.persons, r.extracted_at, d.denomination_id
FROM religion_sex_counts r JOIN d ON coalesce(r.denomination, 'Unknown or not applicable') = d.denomination
