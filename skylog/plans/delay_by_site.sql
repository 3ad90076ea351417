-- Mean and maximum truncated whole-hour delay per launchpad.
SELECT launchpad, avg(h) AS average_delay_hours, max(h) AS max_delay_hours
FROM (SELECT launchpad, CAST(trunc((epoch_ms(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) - epoch_ms(strptime(static_fire_date_utc, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 3600000.0) AS BIGINT) AS h FROM launch_rows)
GROUP BY launchpad
