-- Their marks go with them, and those they mentored are left without a mentor.
DELETE FROM accounts WHERE NOT is_active;

SELECT learner_id, mentor_id, exercise_id, points, is_final
FROM accounts FULL JOIN best_marks USING (learner_id);
