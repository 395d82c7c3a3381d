CREATE OR REPLACE FUNCTION grade_band(points INT)
RETURNS STRING
COMMENT 'Whether points from 0 to 100 pass or fail'
RETURN CASE
    WHEN points BETWEEN 0 AND 100 THEN if(points >= {pass_mark:d}, 'pass', 'fail')
END
