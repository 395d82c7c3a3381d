INSERT INTO ledger BY NAME
SELECT *, 'open' AS batch_name FROM gradebook WHERE status IS DISTINCT FROM 'graded';
