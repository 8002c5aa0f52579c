-- Religion dimension: two pinned labels first, the rest by bytes, the unknown label last.
WITH l AS (SELECT DISTINCT coalesce(religion, 'Unknown or not applicable') AS religion FROM religion_sex_counts)
SELECT (row_number() OVER (ORDER BY religion = 'Unknown or not applicable',
          CASE religion WHEN 'No religious affiliation, including secular and humanist beliefs' THEN 0 WHEN 'Judaism' THEN 1 END NULLS LAST,
          religion))::INT AS religion_id,
       religion, DATE '1900-01-01' AS effective_from, DATE '2999-12-30' AS effective_to
FROM l
