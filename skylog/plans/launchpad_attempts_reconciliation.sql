-- Reported launch attempts and successes per launchpad against the stored launch rows.
SELECT p.id, p.full_name, p.launch_attempts AS reported_attempts, p.launch_successes AS reported_successes,
       coalesce(s.stored_rows, 0) AS stored_rows, coalesce(s.stored_launches, 0) AS stored_launches,
       coalesce(s.stored_successes, 0) AS stored_successes
FROM launchpad_rows p
LEFT JOIN (SELECT launchpad, count(*) AS stored_rows, count(DISTINCT id) AS stored_launches,
                  count(DISTINCT CASE WHEN success THEN id END) AS stored_successes
           FROM launch_rows GROUP BY launchpad) s
  ON p.id = s.launchpad
