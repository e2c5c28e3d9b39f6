-- Distinct feed rows with the light defaulted, the UTC day and a validation reason.
SELECT d.camera_id, d.frame_no, d.ts,
       CASE WHEN d.light IS NULL OR d.light = '' THEN 'Green' ELSE d.light END AS light,
       d.blob_no, d.x, d.y, d.w, d.h, d.area, d.cx, d.cy, d.received_at,
       CAST(timezone('UTC', d.ts) AS DATE) AS day,
       CASE WHEN p.camera_id IS NULL THEN 'unknown_camera'
            WHEN d.blob_no IS NOT NULL
                 AND (d.w < 1 OR d.h < 1 OR d.x < 0 OR d.y < 0
                      OR d.x + d.w > p.frame_width OR d.y + d.h > p.frame_height
                      OR d.area > d.w * d.h) THEN 'bad_box'
       END AS reason
FROM (SELECT DISTINCT * FROM detections) d
LEFT JOIN camera_profiles p ON p.camera_id = d.camera_id
