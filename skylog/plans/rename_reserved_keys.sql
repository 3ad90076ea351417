-- Per launch record: id, whether the top level has the key window, and its value.
WITH ok AS (
  SELECT doc_id, feed, body::JSON AS j FROM feed_docs
  WHERE http_status = 200 AND body IS NOT NULL AND feed IN ('launches', 'launches_latest')
), recs AS (
  SELECT doc_id, 0 AS pos, j AS el FROM ok WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT doc_id, i AS pos, json_extract(j, '$[' || i || ']') AS el
  FROM ok, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE json_type(j) = 'ARRAY'
)
SELECT doc_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(el, '$.id') = 'VARCHAR' THEN json_extract_string(el, '$.id') END AS id,
       coalesce(list_contains(json_keys(el), 'window'), false) AS has_window,
       CASE WHEN json_type(el, '$.window') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.window') AS BIGINT) END AS window_col
FROM recs
