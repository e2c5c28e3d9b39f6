-- Red-light hits per camera and the fine owed at 1000 per hit.
WITH hits AS (
  SELECT d.camera_id
  FROM (SELECT DISTINCT * FROM detections) d
  JOIN camera_profiles p ON p.camera_id = d.camera_id AND p.detector = 'red_light'
  WHERE d.blob_no IS NOT NULL AND d.light = 'Red' AND d.area >= p.min_area
    AND p.x_min < d.x + d.w / 2.0 AND d.x + d.w / 2.0 < p.x_max
    AND p.y_min < d.y + d.h / 2.0 AND d.y + d.h / 2.0 < p.y_max
)
SELECT camera_id, count(*) AS violations, count(*) * 1000.0 AS fine_total
FROM hits GROUP BY camera_id
