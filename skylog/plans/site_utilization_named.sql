-- Site utilization with the launchpad's full name.
SELECT u.launchpad, p.full_name, u.total_launches, u.average_payload
FROM (SELECT l.launchpad, count(l.id) AS total_launches,
             avg(coalesce(p0.mass_kg, 0) + coalesce(p1.mass_kg, 0)) AS average_payload
      FROM launch_rows l
      LEFT JOIN payload_rows p0 ON l.payloads_0 = p0.id
      LEFT JOIN payload_rows p1 ON l.payloads_1 = p1.id
      GROUP BY l.launchpad) u
LEFT JOIN launchpad_rows p ON u.launchpad = p.id
