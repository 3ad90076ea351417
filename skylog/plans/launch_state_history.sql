WITH marked AS (
  SELECT *, lag(id) OVER w IS NULL OR date_utc IS DISTINCT FROM lag(date_utc) OVER w
    OR success IS DISTINCT FROM lag(success) OVER w OR upcoming IS DISTINCT FROM lag(upcoming) OVER w AS begins
  FROM launch_rows
  WINDOW w AS (PARTITION BY id ORDER BY insert_time, date_utc NULLS FIRST, success NULLS FIRST, upcoming NULLS FIRST)
), numbered AS (
  SELECT *, sum(CAST(begins AS BIGINT)) OVER (PARTITION BY id ORDER BY insert_time, date_utc NULLS FIRST,
    success NULLS FIRST, upcoming NULLS FIRST) AS state_no
  FROM marked
), states AS (
  SELECT id, state_no, date_utc, success, upcoming, min(insert_time) AS valid_from, count(*) AS row_count
  FROM numbered GROUP BY id, state_no, date_utc, success, upcoming
)
SELECT id, CAST(state_no AS BIGINT) AS state_no, date_utc, success, upcoming, valid_from,
  lead(valid_from) OVER (PARTITION BY id ORDER BY state_no) AS valid_to, row_count
FROM states
