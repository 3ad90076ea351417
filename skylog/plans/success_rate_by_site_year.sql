-- Rows, successes and whole-percent success rate per launchpad and UTC launch year.
SELECT launchpad, year(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) AS launch_year, count(*) AS total_launches,
       sum(CASE WHEN success THEN 1 ELSE 0 END) AS successful_launches,
       (sum(CASE WHEN success THEN 1 ELSE 0 END) * 100) // count(*) AS launches_success_rate
FROM launch_rows
GROUP BY launchpad, launch_year
