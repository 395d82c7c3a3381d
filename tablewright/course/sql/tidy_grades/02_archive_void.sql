CREATE TABLE IF NOT EXISTS archive LIKE grades;
INSERT INTO archive SELECT * FROM grades WHERE status = 'void';
DELETE FROM grades WHERE status = 'void';
