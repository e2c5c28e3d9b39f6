-- Decoded snapshots of events with a valid padded base64 payload.
SELECT _id AS event_id, from_base64(car_snapshot_base64) AS image,
       CAST(octet_length(from_base64(car_snapshot_base64)) AS BIGINT) AS byte_size
FROM violation_events
WHERE car_snapshot_base64 IS NOT NULL AND length(car_snapshot_base64) > 0
  AND length(car_snapshot_base64) % 4 = 0
  AND regexp_full_match(car_snapshot_base64, '[A-Za-z0-9+/]+={0,2}')
