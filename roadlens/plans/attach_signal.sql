-- Operator signal per detected frame: replay the camera's changes from Green
-- (equal times: green, red, toggle) and take the state at or before the frame.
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
frames AS (
  SELECT camera_id, frame_no, min(ts) AS ts FROM detections GROUP BY camera_id, frame_no
)
SELECT f.camera_id, f.frame_no, f.ts, coalesce(s.signal, 'Green') AS signal
FROM frames f ASOF LEFT JOIN states s ON f.camera_id = s.camera_id AND f.ts >= s.ts
