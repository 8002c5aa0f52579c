-- Manifest rows with no file at their destination.
SELECT archive_id, url, dest FROM archive_manifest WHERE dest NOT IN (SELECT path FROM archive_files)
