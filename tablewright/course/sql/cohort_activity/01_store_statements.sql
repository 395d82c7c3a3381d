-- The log is delivered at least once; keep one copy of every statement.
DROP TABLE IF EXISTS statements;

CREATE TABLE statements USING parquet AS
SELECT DISTINCT * FROM statement_log;
