-- Detections stored more than once, the copy to keep and all ids.
WITH e AS (SELECT *, timezone('UTC', TRY_CAST(trim(detected_at) AS TIMESTAMP)) AS dt FROM violation_events)
SELECT first(_id ORDER BY dt ASC NULLS LAST, _id) AS kept_id,
       camera_id, violation_type, timestamp, count(*) AS copies, list(_id ORDER BY _id) AS ids
FROM e
GROUP BY camera_id, violation_type, timestamp, car_snapshot_base64
HAVING count(*) >= 2
