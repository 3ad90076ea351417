-- Static fire to launch per launch row, in truncated whole hours and fractional hours.
SELECT id, CAST(trunc((epoch_ms(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) - epoch_ms(strptime(static_fire_date_utc, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 3600000.0) AS BIGINT) AS whole_hours, ((epoch_ms(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) - epoch_ms(strptime(static_fire_date_utc, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 3600000.0) AS fractional_hours
FROM launch_rows
