-- Yearly success rate over the stored launch rows plus every status 200 latest-launch record.
WITH latest AS (
  SELECT body::JSON AS el FROM feed_docs
  WHERE feed = 'launches_latest' AND http_status = 200 AND body IS NOT NULL
), all_rows AS (
  SELECT date_utc, success FROM launch_rows
  UNION ALL
  SELECT CASE WHEN json_type(el, '$.date_utc') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.date_utc') END,
         CASE WHEN json_type(el, '$.success') = 'BOOLEAN' THEN CAST(json_extract(el, '$.success') AS BOOLEAN) END
  FROM latest
)
SELECT count(*) AS total_launches,
       sum(CASE WHEN success THEN 1 ELSE 0 END) AS successful_launches,
       (sum(CASE WHEN success THEN 1 ELSE 0 END) * 100) // count(*) AS launches_success_rate,
       year(strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ')) AS launch_year
FROM all_rows
GROUP BY launch_year
ORDER BY launch_year ASC NULLS LAST
