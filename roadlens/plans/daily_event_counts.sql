-- Events per camera, UTC day and type, one per detection.
WITH e AS (SELECT *, timezone('UTC', TRY_CAST(trim(detected_at) AS TIMESTAMP)) AS dt FROM violation_events),
kept AS (
  SELECT camera_id, violation_type, first(dt ORDER BY dt ASC NULLS LAST, _id) AS dt
  FROM e GROUP BY camera_id, violation_type, timestamp, car_snapshot_base64
)
SELECT camera_id, CAST(timezone('UTC', dt) AS DATE) AS event_date, violation_type, count(*) AS events
FROM kept GROUP BY ALL
