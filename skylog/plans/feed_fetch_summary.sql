-- Per feed: responses, successful and failed ones, records delivered and distinct record ids.
WITH ok AS (
  SELECT doc_id, feed, body::JSON AS j FROM feed_docs WHERE http_status = 200 AND body IS NOT NULL
), recs AS (
  SELECT feed, j AS el FROM ok WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT feed, json_extract(j, '$[' || i || ']') AS el
  FROM ok, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE json_type(j) = 'ARRAY'
), per_feed AS (
  SELECT feed, count(*) AS records,
         count(DISTINCT CASE WHEN json_type(el, '$.id') = 'VARCHAR' THEN json_extract_string(el, '$.id') END) AS ids
  FROM recs GROUP BY feed
), resp AS (
  SELECT feed, count(*) AS responses,
         count(*) FILTER (WHERE http_status = 200) AS ok_responses,
         count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failed_responses
  FROM feed_docs GROUP BY feed
)
SELECT r.feed, r.responses, r.ok_responses, r.failed_responses,
       coalesce(p.records, 0) AS records, coalesce(p.ids, 0) AS distinct_record_ids
FROM resp r LEFT JOIN per_feed p ON r.feed = p.feed
