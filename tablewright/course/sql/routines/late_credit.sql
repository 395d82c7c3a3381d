CREATE OR REPLACE FUNCTION late_credit(handed_in TIMESTAMP_NTZ, deadline TIMESTAMP_NTZ)
RETURNS INT
COMMENT 'Percent of credit left after taking 10 off for each started 24 hours of delay'
RETURN CASE
    WHEN handed_in <= deadline THEN 100
    WHEN handed_in > deadline THEN greatest(
        0, 90 - 10 * ((handed_in - deadline - INTERVAL '0.000001' SECOND) DIV INTERVAL '24' HOUR)
    )
END
