-- Without any hand-in the sum is null, and the draft keeps its number of attempts.
UPDATE grades
SET attempts = coalesce(
    (SELECT sum(1) FROM script_files
     WHERE script_files.learner_id = grades.learner_id
         AND script_files.exercise_id = grades.exercise_id),
    attempts)
WHERE status = 'draft';
