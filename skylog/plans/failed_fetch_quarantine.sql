-- Responses that did not succeed, with what their body holds.
SELECT doc_id, feed, url, http_status, fetched_at,
       CASE WHEN body IS NULL THEN 'none' WHEN json_valid(body) THEN 'json' ELSE 'text' END AS body_kind
FROM feed_docs
WHERE http_status IS DISTINCT FROM 200
