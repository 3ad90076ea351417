-- Rows, successes and whole-percent success rate per rocket.
SELECT rocket, count(*) AS total_launches,
       sum(CASE WHEN success THEN 1 ELSE 0 END) AS successful_launches,
       (sum(CASE WHEN success THEN 1 ELSE 0 END) * 100) // count(*) AS launches_success_rate
FROM launch_rows
GROUP BY rocket
