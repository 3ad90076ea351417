WITH newest AS (
  SELECT * FROM launch_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_time DESC, name DESC NULLS LAST, flight_number DESC NULLS LAST,
    date_utc DESC NULLS LAST, date_precision DESC NULLS LAST, static_fire_date_utc DESC NULLS LAST, window_col DESC NULLS LAST,
    success DESC NULLS LAST, upcoming DESC NULLS LAST, rocket DESC NULLS LAST, launchpad DESC NULLS LAST,
    payloads_0 DESC NULLS LAST, payloads_1 DESC NULLS LAST, payloads_2 DESC NULLS LAST, payloads_3 DESC NULLS LAST,
    payloads_4 DESC NULLS LAST, payloads_5 DESC NULLS LAST, cores_0_core DESC NULLS LAST, cores_0_flight DESC NULLS LAST,
    cores_0_landing_success DESC NULLS LAST, cores_0_landpad DESC NULLS LAST) = 1
), flown AS (
  SELECT id, cores_0_core AS core, CAST(replace(date_utc, 'Z', '') AS TIMESTAMP) AS launch_time
  FROM newest WHERE cores_0_core IS NOT NULL AND date_utc IS NOT NULL AND upcoming IS DISTINCT FROM true
)
SELECT id, core, launch_time, row_number() OVER w AS flight_no, lag(id) OVER w AS previous_id,
  (epoch_us(launch_time) - epoch_us(lag(launch_time) OVER w)) / 3.6e9 AS turnaround_hours
FROM flown WINDOW w AS (PARTITION BY core ORDER BY launch_time, id)
