-- after shared/raking.sql
-- The convergence log of a restartable fit equals that of an unbroken one.
SELECT sweep::INT AS sweep, delta FROM log
