-- Launch ids stored more than once, with loads, exact copies and first and last load.
SELECT r.id, r.row_count, r.distinct_loads, r.row_count - x.distinct_rows AS exact_copies,
       r.first_insert_time, r.last_insert_time
FROM (SELECT id, count(*) AS row_count, count(DISTINCT insert_time) AS distinct_loads,
             min(insert_time) AS first_insert_time, max(insert_time) AS last_insert_time
      FROM launch_rows GROUP BY id HAVING count(*) > 1) r
JOIN (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM launch_rows) GROUP BY id) x
  ON r.id = x.id
