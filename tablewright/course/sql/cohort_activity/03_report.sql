-- The shared default account is a hot key in the view's join. Spark would leave it in one task
-- to reuse the join's partitioning for the distinct count.
SET spark.sql.adaptive.forceOptimizeSkewedJoin = true;

SELECT
    cohort,
    CAST(started_at AS DATE) AS log_date,
    count(*) AS statements,
    count(error_code) AS failed,
    count(DISTINCT learner_id) AS learner_count
FROM cohort_statements
GROUP BY ALL
