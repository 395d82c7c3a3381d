INSERT INTO best_marks AS best
SELECT learner_id, exercise_id, max(points), true
FROM gradebook LEFT SEMI JOIN accounts USING (learner_id)
WHERE status = 'graded' AND exercise_id IS NOT NULL AND points BETWEEN 0 AND 100
GROUP BY learner_id, exercise_id
ON CONFLICT (learner_id, exercise_id)
DO UPDATE SET points = excluded.points, is_final = true WHERE excluded.points >= best.points;

-- A mark that is still open counts only where it is better.
INSERT INTO best_marks AS best
SELECT learner_id, exercise_id, max(points), false
FROM gradebook LEFT SEMI JOIN accounts USING (learner_id)
WHERE status IN ('draft', 'appealed') AND exercise_id IS NOT NULL AND points BETWEEN 0 AND 100
GROUP BY learner_id, exercise_id
ON CONFLICT (learner_id, exercise_id)
DO UPDATE SET points = excluded.points, is_final = false WHERE excluded.points > best.points;
