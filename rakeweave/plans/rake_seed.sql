-- after shared/raking.sql
-- The convergence log of raking: the first margin's mean target, then each sweep's mean absolute change.
SELECT sweep::INT AS sweep, delta FROM log
