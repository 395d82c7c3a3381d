-- A mentor without an account is stored as none.
INSERT INTO accounts
SELECT own.learner_id, mentor.learner_id, own.is_active
FROM learners own LEFT JOIN learners mentor ON mentor.learner_id = own.mentor_id
ON CONFLICT DO NOTHING;
