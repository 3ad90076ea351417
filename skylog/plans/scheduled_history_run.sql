-- Yearly success rate over the records of the status 200 launch history pages.
WITH ok AS (
  SELECT body::JSON AS j FROM feed_docs
  WHERE feed = 'launches' AND http_status = 200 AND body IS NOT NULL
), recs AS (
  SELECT json_extract(j, '$[' || i || ']') AS el
  FROM ok, range(CAST(json_array_length(j) AS BIGINT)) t(i)
), typed AS (
  SELECT year(strptime(json_extract_string(el, '$.date_utc'), '%Y-%m-%dT%H:%M:%S.%gZ')) AS launch_year,
         CASE WHEN json_type(el, '$.success') = 'BOOLEAN' AND CAST(json_extract(el, '$.success') AS BOOLEAN)
              THEN 1 ELSE 0 END AS ok
  FROM recs
)
SELECT count(*) AS total_launches, sum(ok) AS successful_launches,
       (sum(ok) * 100) // count(*) AS launches_success_rate, launch_year
FROM typed
GROUP BY launch_year
ORDER BY launch_year ASC NULLS LAST
