-- Files directly in raw-data/ ending in .zip.
SELECT path, length, modification_time FROM archive_files WHERE regexp_full_match(path, 'raw-data/[^/]+\.zip')
