-- after shared/raking.sql
-- The seed paired with the table after one sweep: pairs, mean and largest absolute change.
SELECT count(*)::BIGINT AS n_paired, avg(abs(persons - prev)) AS mean_abs_change, max(abs(persons - prev)) AS max_abs_change FROM r1
