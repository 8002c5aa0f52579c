-- after shared/raking.sql
-- Raking with rounding, a cap of five sweeps and the 0.4 stop rule: the fitted cells.
SELECT * FROM fitted
