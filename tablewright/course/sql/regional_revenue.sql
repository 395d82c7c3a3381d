-- Orders are totalled per customer first, so no customer is a hot key in the join.
-- try_cast rounds a price to cents and turns NaN and infinity into null.
WITH yearly AS (
    SELECT
        o_custkey,
        year(o_orderdate) AS order_year,
        count(*) AS order_count,
        sum(try_cast(o_totalprice AS DECIMAL(38, 2))) AS revenue
    FROM orders
    WHERE o_orderdate >= make_timestamp_ntz(:first_year, 1, 1, 0, 0, 0)
        AND o_orderdate < make_timestamp_ntz(:last_year + 1, 1, 1, 0, 0, 0)
    GROUP BY ALL
)
SELECT
    r_name AS region_name,
    order_year,
    sum(order_count) AS order_count,
    CAST(sum(revenue) AS DOUBLE) AS revenue
FROM yearly
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name, order_year
