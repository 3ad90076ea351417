-- Launch and static-fire texts parsed strictly as UTC, and the launch year.
SELECT id,
       strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS launch_time,
       strptime(static_fire_date_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS static_fire_time,
       year(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) AS launch_year
FROM launch_rows
