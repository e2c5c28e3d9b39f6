-- Red-light hits: distinct blob rows of red-light cameras, light exactly 'Red',
-- area at least the minimum, box centre strictly inside the stop band.
SELECT d.camera_id, d.frame_no, d.ts, d.blob_no, d.x, d.y, d.w, d.h, d.area,
       p.violation_type, p.rule_id
FROM (SELECT DISTINCT * FROM detections) d
JOIN camera_profiles p ON p.camera_id = d.camera_id AND p.detector = 'red_light'
WHERE d.blob_no IS NOT NULL AND d.light = 'Red' AND d.area >= p.min_area
  AND p.x_min < d.x + d.w / 2.0 AND d.x + d.w / 2.0 < p.x_max
  AND p.y_min < d.y + d.h / 2.0 AND d.y + d.h / 2.0 < p.y_max
