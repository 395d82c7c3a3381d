CREATE OR REPLACE FUNCTION course_standings(course STRING, min_points INT)
RETURNS TABLE (learner_id BIGINT, solved BIGINT, best_points INT)
COMMENT 'Per learner, the exercises of a course that were solved with at least min_points'
RETURN
    SELECT gradebook.learner_id, count(DISTINCT gradebook.exercise_id), max(gradebook.points)
    FROM gradebook
    JOIN exercises ON exercises.exercise_id = gradebook.exercise_id
    WHERE exercises.course = course_standings.course
        AND gradebook.points >= course_standings.min_points
        AND gradebook.learner_id IS NOT NULL
    GROUP BY gradebook.learner_id
