INSERT INTO grades
WITH firsts AS (
    SELECT learner_id, min(grade_id) AS grade_id
    FROM gradebook
    WHERE exercise_id IS NOT NULL AND (points IS NULL OR points BETWEEN 0 AND 100)
    GROUP BY learner_id, exercise_id
)
SELECT * FROM gradebook
WHERE grade_id IN (SELECT grade_id FROM firsts SEMI JOIN accounts USING (learner_id));
