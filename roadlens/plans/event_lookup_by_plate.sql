-- Events of the plate that most events show.
WITH e AS (
  SELECT *, regexp_replace(translate(license_plate, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                           '[^A-Z0-9]', '', 'g') AS plate
  FROM violation_events
)
SELECT _id, camera_id, violation_type, timestamp, detected_at, snapshot_size, license_plate
FROM e
WHERE plate = (SELECT plate FROM e WHERE plate <> '' GROUP BY plate ORDER BY count(*) DESC, plate LIMIT 1)
