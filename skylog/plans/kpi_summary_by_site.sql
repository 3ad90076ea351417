-- KPI summary per launchpad: distinct launches, successful rows, mean slot-0 mass, mean fractional delay.
SELECT launchpad, count(DISTINCT id) AS total_launches,
       sum(CASE WHEN success THEN 1 ELSE 0 END) AS successful_launches,
       avg(mass_kg) AS average_payload_mass_kg,
       avg(delay) AS average_delay_hours
FROM (SELECT l.launchpad AS launchpad, l.id, l.success, p.mass_kg,
             ((epoch_ms(strptime(l.date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) - epoch_ms(strptime(l.static_fire_date_utc, '%Y-%m-%dT%H:%M:%S.%gZ'))) / 3600000.0) AS delay
      FROM launch_rows l LEFT JOIN payload_rows p ON l.payloads_0 = p.id)
GROUP BY launchpad
