-- Red-light hits judged by the operator's signal, not the camera's light.
WITH c AS (
  SELECT camera_id, ts, lower(trim(action)) AS act,
         CASE lower(trim(action)) WHEN 'green' THEN 0 WHEN 'red' THEN 1 WHEN 'toggle' THEN 2 END AS prio
  FROM (SELECT DISTINCT * FROM signal_changes)
  WHERE lower(trim(action)) IN ('green', 'red', 'toggle')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY ts, prio) AS rn FROM c
), s AS (
  SELECT *,
         sum(CASE WHEN act = 'toggle' THEN 1 ELSE 0 END) OVER (
           PARTITION BY camera_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS toggles,
         max(CASE WHEN act <> 'toggle' THEN rn END) OVER (
           PARTITION BY camera_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS set_rn
  FROM r
), per_change AS (
  SELECT s.camera_id, s.ts, s.rn,
         CASE WHEN ((CASE WHEN z.act = 'red' THEN 1 ELSE 0 END)
                    + (s.toggles - coalesce(z.toggles, 0))) % 2 = 1 THEN 'Red' ELSE 'Green' END AS signal
  FROM s LEFT JOIN s z ON z.camera_id = s.camera_id AND z.rn = s.set_rn
), states AS (
  SELECT camera_id, ts, arg_max(signal, rn) AS signal FROM per_change GROUP BY camera_id, ts
),
cand AS (
  SELECT d.camera_id, d.frame_no, d.ts, d.blob_no, d.area
  FROM (SELECT DISTINCT * FROM detections) d
  JOIN camera_profiles p ON p.camera_id = d.camera_id AND p.detector = 'red_light'
  WHERE d.blob_no IS NOT NULL AND d.area >= p.min_area
    AND p.x_min < d.x + d.w / 2.0 AND d.x + d.w / 2.0 < p.x_max
    AND p.y_min < d.y + d.h / 2.0 AND d.y + d.h / 2.0 < p.y_max
), judged AS (
  SELECT c.*, coalesce(s.signal, 'Green') AS signal
  FROM cand c ASOF LEFT JOIN states s ON c.camera_id = s.camera_id AND c.ts >= s.ts
)
SELECT camera_id, frame_no, ts, blob_no, area, signal FROM judged WHERE signal = 'Red'
