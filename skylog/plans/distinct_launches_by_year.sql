-- Stored rows against distinct launch ids per UTC launch year.
SELECT year(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) AS launch_year, count(*) AS row_count, count(DISTINCT id) AS distinct_launches
FROM launch_rows
GROUP BY launch_year
