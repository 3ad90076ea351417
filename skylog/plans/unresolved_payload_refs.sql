-- Payload references by launch and slot that match no stored payload id.
SELECT id, CAST(slot AS INTEGER) AS slot, payload_id, count(*) AS rows
FROM (SELECT id, 0 AS slot, payloads_0 AS payload_id FROM launch_rows UNION ALL SELECT id, 1 AS slot, payloads_1 AS payload_id FROM launch_rows UNION ALL SELECT id, 2 AS slot, payloads_2 AS payload_id FROM launch_rows UNION ALL SELECT id, 3 AS slot, payloads_3 AS payload_id FROM launch_rows UNION ALL SELECT id, 4 AS slot, payloads_4 AS payload_id FROM launch_rows UNION ALL SELECT id, 5 AS slot, payloads_5 AS payload_id FROM launch_rows) r
WHERE payload_id IS NOT NULL AND payload_id NOT IN (SELECT id FROM payload_rows WHERE id IS NOT NULL)
GROUP BY id, slot, payload_id
