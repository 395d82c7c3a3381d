-- Statements of null or unknown learners stay, with a null cohort.
CREATE OR REPLACE VIEW cohort_statements AS
SELECT statements.*, learners.cohort
FROM statements
LEFT JOIN learners ON learners.learner_id = statements.learner_id;
