-- Payload rows, rows with a known mass, and mean and maximum known mass per orbit.
SELECT orbit, count(*) AS payloads, count(mass_kg) AS with_mass, avg(mass_kg) AS average_mass_kg,
       max(mass_kg) AS max_mass_kg
FROM payload_rows GROUP BY orbit
