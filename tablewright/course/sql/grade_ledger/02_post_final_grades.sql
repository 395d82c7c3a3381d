INSERT INTO ledger BY NAME
SELECT *, 'final' AS batch_name FROM gradebook WHERE status = 'graded';
