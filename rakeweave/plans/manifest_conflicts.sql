-- Manifest rows that repeat a destination or match a file only ignoring case.
WITH m AS (SELECT *, count(*) OVER (PARTITION BY dest) AS n_listed FROM archive_manifest)
SELECT archive_id, dest,
       CASE WHEN n_listed > 1 THEN 'repeated'
            WHEN dest NOT IN (SELECT path FROM archive_files) AND lower(dest) IN (SELECT lower(path) FROM archive_files) THEN 'case' END AS reason,
       n_listed::BIGINT AS n_listed
FROM m
WHERE n_listed > 1 OR (dest NOT IN (SELECT path FROM archive_files) AND lower(dest) IN (SELECT lower(path) FROM archive_files))
