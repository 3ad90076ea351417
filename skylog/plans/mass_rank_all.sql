-- Dense rank of every launch row by two-slot mass, largest first.
WITH m AS (
  SELECT l.id, l.name, CAST(coalesce(p0.mass_kg, 0) + coalesce(p1.mass_kg, 0) AS DOUBLE) AS total_mass_kg
  FROM launch_rows l
  LEFT JOIN payload_rows p0 ON l.payloads_0 = p0.id
  LEFT JOIN payload_rows p1 ON l.payloads_1 = p1.id)
SELECT id, name, total_mass_kg, dense_rank() OVER (ORDER BY total_mass_kg DESC) AS mass_rank FROM m
