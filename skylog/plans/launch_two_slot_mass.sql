-- Masses of the first two payloads per launch row and their sum, NULL counting 0.
SELECT l.id, l.name, l.launchpad, p0.mass_kg AS mass_0, p1.mass_kg AS mass_1,
       CAST(coalesce(p0.mass_kg, 0) + coalesce(p1.mass_kg, 0) AS DOUBLE) AS total_mass_kg
FROM launch_rows l
LEFT JOIN payload_rows p0 ON l.payloads_0 = p0.id
LEFT JOIN payload_rows p1 ON l.payloads_1 = p1.id
