-- Dashboard card fields per event.
WITH e AS (
  SELECT *, CAST(floor((snapshot_size * 10 + 512) / 1024.0) AS BIGINT) AS tenths
  FROM violation_events
)
SELECT _id,
       CASE WHEN camera_id IS NULL OR camera_id = '' THEN '—' ELSE camera_id END AS camera_label,
       CASE WHEN violation_type IS NULL OR violation_type = '' THEN '—' ELSE violation_type END AS type_label,
       CASE WHEN violation_type = 'Red Light Crossing' THEN 'red-light' ELSE 'wrong-dir' END AS type_class,
       coalesce(snapshot_size > 0, false) AS has_image,
       CASE WHEN license_plate IS NULL OR license_plate = '' THEN 'Not detected' ELSE license_plate END AS plate_label,
       CASE WHEN snapshot_size IS NULL OR snapshot_size = 0 THEN '—'
            ELSE CAST(CAST(floor(tenths / 10) AS BIGINT) AS VARCHAR) || '.'
                 || CAST(tenths - 10 * CAST(floor(tenths / 10) AS BIGINT) AS VARCHAR) || ' KB' END AS size_label,
       right(_id, 8) AS short_id
FROM e
