-- Per launch record: id, payload count, first three payload ids and first two core ids.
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
       CASE WHEN json_type(el, '$.payloads') = 'ARRAY' THEN CAST(json_array_length(el, '$.payloads') AS INTEGER) END AS payload_count,
       json_extract_string(el, '$.payloads[0]') AS payloads_0,
       json_extract_string(el, '$.payloads[1]') AS payloads_1,
       json_extract_string(el, '$.payloads[2]') AS payloads_2,
       json_extract_string(el, '$.cores[0].core') AS cores_0_core,
       json_extract_string(el, '$.cores[1].core') AS cores_1_core
FROM recs
