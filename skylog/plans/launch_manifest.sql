WITH newest AS (
  SELECT * FROM launch_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_time DESC, name DESC NULLS LAST, flight_number DESC NULLS LAST,
    date_utc DESC NULLS LAST, date_precision DESC NULLS LAST, static_fire_date_utc DESC NULLS LAST, window_col DESC NULLS LAST,
    success DESC NULLS LAST, upcoming DESC NULLS LAST, rocket DESC NULLS LAST, launchpad DESC NULLS LAST,
    payloads_0 DESC NULLS LAST, payloads_1 DESC NULLS LAST, payloads_2 DESC NULLS LAST, payloads_3 DESC NULLS LAST,
    payloads_4 DESC NULLS LAST, payloads_5 DESC NULLS LAST, cores_0_core DESC NULLS LAST, cores_0_flight DESC NULLS LAST,
    cores_0_landing_success DESC NULLS LAST, cores_0_landpad DESC NULLS LAST) = 1
), masses AS (
  SELECT id AS payload, mass_kg FROM payload_rows
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_time DESC, mass_kg DESC NULLS LAST) = 1
), slots AS (
  SELECT id, unnest([payloads_0, payloads_1, payloads_2, payloads_3, payloads_4, payloads_5]) AS payload FROM newest
), loads AS (
  SELECT id, count(payload) AS n, coalesce(sum(mass_kg), 0) AS mass, count(payload) - count(mass_kg) AS unknown
  FROM slots LEFT JOIN masses USING (payload) GROUP BY id
)
SELECT id, name, CAST(replace(date_utc, 'Z', '') AS TIMESTAMP) AS launch_time, success,
  (SELECT max(full_name) FROM launchpad_rows p WHERE p.id = launchpad) AS site_name,
  (SELECT max(full_name) FROM landpad_rows p WHERE p.id = cores_0_landpad) AS landpad_name,
  n AS payload_count, mass AS total_mass_kg, unknown AS unknown_masses
FROM newest JOIN loads USING (id)
