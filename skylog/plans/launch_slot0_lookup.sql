-- Each launch row with its first payload's name and mass (left lookup).
SELECT l.id, l.payloads_0, p.name AS payload_name, p.mass_kg
FROM launch_rows l LEFT JOIN payload_rows p ON l.payloads_0 = p.id
