-- Running number of each camera's red-light hits in (frame_no, blob_no) order.
WITH hits AS (
  SELECT d.camera_id, d.frame_no, d.blob_no
  FROM (SELECT DISTINCT * FROM detections) d
  JOIN camera_profiles p ON p.camera_id = d.camera_id AND p.detector = 'red_light'
  WHERE d.blob_no IS NOT NULL AND d.light = 'Red' AND d.area >= p.min_area
    AND p.x_min < d.x + d.w / 2.0 AND d.x + d.w / 2.0 < p.x_max
    AND p.y_min < d.y + d.h / 2.0 AND d.y + d.h / 2.0 < p.y_max
)
SELECT camera_id, frame_no, blob_no,
       row_number() OVER (PARTITION BY camera_id ORDER BY frame_no, blob_no) AS running_count,
       row_number() OVER (PARTITION BY camera_id ORDER BY frame_no, blob_no) - 1 AS snapshot_no
FROM hits
