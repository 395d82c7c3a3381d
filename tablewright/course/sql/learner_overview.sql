CREATE VIEW practice_per_learner AS
SELECT learner_id, full_name, workstation.ram_gb, coalesce(logged, 0) AS statements, last_started_at
FROM learners
LEFT JOIN (SELECT learner_id, count(*) AS logged, max(started_at) AS last_started_at
           FROM statement_log
           GROUP BY learner_id) USING (learner_id);

CREATE VIEW learner_overview AS
SELECT learner_id, full_name, ram_gb, statements, last_started_at, coalesce(graded, 0) AS grades
FROM practice_per_learner
LEFT JOIN (SELECT learner_id, count(*) AS graded FROM gradebook GROUP BY learner_id)
    USING (learner_id);
