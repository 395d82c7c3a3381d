-- Stores the valid final grades as :working_table, raised toward a mean of :target_mean.
BEGIN
    DECLARE grades BIGINT;
    DECLARE points_short BIGINT;
    DECLARE raise_by INT;

    DROP TABLE IF EXISTS IDENTIFIER(:working_table);
    CREATE TABLE IDENTIFIER(:working_table) USING parquet AS
    SELECT grade_id, 0 AS uplift, points
    FROM gradebook
    WHERE status = 'graded' AND points BETWEEN 0 AND 100;

    -- Comparing totals in place of means keeps the arithmetic exact.
    SET (grades, points_short) = (
        SELECT count(*), :target_mean * count(*) - sum(points) FROM IDENTIFIER(:working_table)
    );

    IF points_short > 0 THEN
        SET raise_by = (points_short + grades - 1) DIV grades;

        -- A Parquet table cannot be updated in place, so its successor takes over its name.
        DROP TABLE IF EXISTS raised_grades;
        CREATE TABLE raised_grades USING parquet AS
        SELECT grade_id, raise_by AS uplift, least(points + raise_by, 100) AS points
        FROM IDENTIFIER(:working_table);
        DROP TABLE IDENTIFIER(:working_table);
        ALTER TABLE raised_grades RENAME TO IDENTIFIER(:working_table);
    END IF;
END
