-- Payload rows and total and mean known mass per first-listed customer.
SELECT customers_0, count(*) AS payloads, sum(mass_kg) AS total_mass_kg, avg(mass_kg) AS average_mass_kg
FROM payload_rows GROUP BY customers_0
