CREATE OR REPLACE FUNCTION bands_by_exercise(wanted_status STRING)
RETURNS TABLE (exercise_id BIGINT, band STRING, grades BIGINT, learner_count BIGINT)
COMMENT 'The grades of one status and their learners, by exercise and band'
RETURN
    SELECT exercise_id, band, count(*), count(DISTINCT learner_id)
    FROM (SELECT exercise_id, learner_id, grade_band(points) AS band
          FROM gradebook
          WHERE status = wanted_status)
    GROUP BY exercise_id, band
