-- The 50 newest events by detected_at (unknown last), then _id; no snapshot.
SELECT CAST(row_number() OVER (ORDER BY dt DESC NULLS LAST, _id) AS INTEGER) AS rank,
       _id, camera_id, violation_type, timestamp, dt AS detected_at, snapshot_size, license_plate
FROM (SELECT *, timezone('UTC', TRY_CAST(trim(detected_at) AS TIMESTAMP)) AS dt FROM violation_events)
ORDER BY dt DESC NULLS LAST, _id
LIMIT 50
