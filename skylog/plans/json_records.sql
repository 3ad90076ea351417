-- Records of status 200 bodies: array elements by position, or the single object at 0.
WITH ok AS (
  SELECT doc_id, feed, body::JSON AS j FROM feed_docs WHERE http_status = 200 AND body IS NOT NULL
), recs AS (
  SELECT doc_id, feed, 0 AS pos, j AS el FROM ok WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT doc_id, feed, i AS pos, json_extract(j, '$[' || i || ']') AS el
  FROM ok, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE json_type(j) = 'ARRAY'
)
SELECT doc_id, feed, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(el, '$.id') = 'VARCHAR' THEN json_extract_string(el, '$.id') END AS record_id,
       CASE WHEN json_type(el) = 'OBJECT' THEN CAST(len(json_keys(el)) AS INTEGER) END AS key_count
FROM recs
