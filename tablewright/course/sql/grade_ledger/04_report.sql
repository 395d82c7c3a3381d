SELECT batch_name, exercise_id, count(*) AS grades, sum(points) AS total_points
FROM ledger
GROUP BY ALL
