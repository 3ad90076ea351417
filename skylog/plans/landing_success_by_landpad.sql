-- Landings, successes and whole-percent rate per first-core landing pad, with its name.
SELECT l.cores_0_landpad, p.full_name, count(*) AS landings,
       sum(CASE WHEN l.cores_0_landing_success THEN 1 ELSE 0 END) AS successes,
       (sum(CASE WHEN l.cores_0_landing_success THEN 1 ELSE 0 END) * 100) // count(*) AS success_rate
FROM launch_rows l LEFT JOIN landpad_rows p ON l.cores_0_landpad = p.id
WHERE l.cores_0_landpad IS NOT NULL
GROUP BY l.cores_0_landpad, p.full_name
