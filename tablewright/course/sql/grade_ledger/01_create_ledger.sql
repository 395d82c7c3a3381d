DROP TABLE IF EXISTS ledger;

CREATE TABLE ledger USING parquet AS
SELECT *, CAST(NULL AS STRING) AS batch_name FROM gradebook LIMIT 0;
