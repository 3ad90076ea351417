-- Each status 200 latest-launch record fitted to the stored launch table's columns:
-- the leaf at the column's flat path, numbers for integer columns rounded to nearest.
WITH latest AS (
  SELECT doc_id, body::JSON AS el FROM feed_docs
  WHERE feed = 'launches_latest' AND http_status = 200 AND body IS NOT NULL
)
SELECT doc_id,
       CASE WHEN json_type(el, '$.id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.id') END AS id,
       CASE WHEN json_type(el, '$.name') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.name') END AS name,
       CASE WHEN json_type(el, '$.flight_number') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.flight_number') AS BIGINT)
            WHEN json_type(el, '$.flight_number') = 'DOUBLE' THEN CAST(round(CAST(json_extract(el, '$.flight_number') AS DOUBLE)) AS BIGINT) END AS flight_number,
       CASE WHEN json_type(el, '$.date_utc') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.date_utc') END AS date_utc,
       CASE WHEN json_type(el, '$.date_precision') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.date_precision') END AS date_precision,
       CASE WHEN json_type(el, '$.static_fire_date_utc') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.static_fire_date_utc') END AS static_fire_date_utc,
       CASE WHEN json_type(el, '$.window') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.window') AS BIGINT)
            WHEN json_type(el, '$.window') = 'DOUBLE' THEN CAST(round(CAST(json_extract(el, '$.window') AS DOUBLE)) AS BIGINT) END AS window_col,
       CASE WHEN json_type(el, '$.success') = 'BOOLEAN' THEN CAST(json_extract(el, '$.success') AS BOOLEAN) END AS success,
       CASE WHEN json_type(el, '$.upcoming') = 'BOOLEAN' THEN CAST(json_extract(el, '$.upcoming') AS BOOLEAN) END AS upcoming,
       CASE WHEN json_type(el, '$.rocket') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.rocket') END AS rocket,
       CASE WHEN json_type(el, '$.launchpad') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.launchpad') END AS launchpad,
       CASE WHEN json_type(el, '$.payloads[0]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[0]') END AS payloads_0,
       CASE WHEN json_type(el, '$.payloads[1]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[1]') END AS payloads_1,
       CASE WHEN json_type(el, '$.payloads[2]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[2]') END AS payloads_2,
       CASE WHEN json_type(el, '$.payloads[3]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[3]') END AS payloads_3,
       CASE WHEN json_type(el, '$.payloads[4]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[4]') END AS payloads_4,
       CASE WHEN json_type(el, '$.payloads[5]') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.payloads[5]') END AS payloads_5,
       CASE WHEN json_type(el, '$.cores[0].core') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.cores[0].core') END AS cores_0_core,
       CASE WHEN json_type(el, '$.cores[0].flight') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.cores[0].flight') AS BIGINT)
            WHEN json_type(el, '$.cores[0].flight') = 'DOUBLE' THEN CAST(round(CAST(json_extract(el, '$.cores[0].flight') AS DOUBLE)) AS BIGINT) END AS cores_0_flight,
       CASE WHEN json_type(el, '$.cores[0].landing_success') = 'BOOLEAN' THEN CAST(json_extract(el, '$.cores[0].landing_success') AS BOOLEAN) END AS cores_0_landing_success,
       CASE WHEN json_type(el, '$.cores[0].landpad') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.cores[0].landpad') END AS cores_0_landpad,
       CASE WHEN json_type(el, '$.fairings.reused') = 'BOOLEAN' THEN CAST(json_extract(el, '$.fairings.reused') AS BOOLEAN) END AS fairings_reused,
       CASE WHEN json_type(el, '$.links.patch.small') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.links.patch.small') END AS links_patch_small,
       CASE WHEN json_type(el, '$.details') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.details') END AS details,
       CASE WHEN json_type(el, '$.failures[0].reason') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN json_extract_string(el, '$.failures[0].reason') END AS failures_0_reason
FROM latest
