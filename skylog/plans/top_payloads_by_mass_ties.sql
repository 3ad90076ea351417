-- Payload rows whose known mass is among the five largest distinct masses.
SELECT id, name, mass_kg FROM payload_rows
WHERE mass_kg IN (SELECT DISTINCT mass_kg FROM payload_rows WHERE mass_kg IS NOT NULL ORDER BY mass_kg DESC LIMIT 5)
ORDER BY mass_kg DESC, id ASC
