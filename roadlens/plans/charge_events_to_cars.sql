-- Every detection's car, by plate, and whether it can be charged.
WITH readings AS (
  SELECT event_id, seq, confidence, regexp_replace(translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS n
  FROM (SELECT DISTINCT * FROM plate_readings) WHERE confidence >= 0.3
),
ocr AS (SELECT event_id, first(n ORDER BY confidence DESC, seq) AS n FROM readings WHERE length(n) BETWEEN 3 AND 15 GROUP BY event_id),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id, violation_type, timestamp, car_snapshot_base64
                               ORDER BY TRY_CAST(trim(detected_at) AS TIMESTAMP) NULLS LAST, _id) AS copy
  FROM violation_events
),
shown AS (
  SELECT e._id, nullif(regexp_replace(translate(coalesce(nullif(e.license_plate, ''), o.n), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g'), '') AS plate,
         CASE WHEN e.violation_type = 'Wrong Direction' THEN 3 ELSE 1 END AS rule,
         CASE WHEN isfinite(e.timestamp) THEN make_timestamptz(CAST(round(e.timestamp * 1e6) AS BIGINT)) END AS time
  FROM kept e LEFT JOIN ocr o ON o.event_id = e._id WHERE e.copy = 1
),
owners AS (
  SELECT regexp_replace(translate(license_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS plate,
         count(*) AS n, min(id) AS id
  FROM cars GROUP BY 1
),
matched AS (
  SELECT s.*, o.n, CASE WHEN o.n = 1 THEN o.id END AS car_id FROM shown s LEFT JOIN owners o ON o.plate = s.plate
)
SELECT _id, plate, car_id, rule, time,
       CASE WHEN plate IS NULL THEN 'no_plate' WHEN n IS NULL THEN 'unknown_car' WHEN n > 1 THEN 'ambiguous'
            WHEN time IS NULL THEN 'no_time'
            WHEN EXISTS (SELECT 1 FROM violations v WHERE v.car = m.car_id AND v.rule = m.rule AND v.time = m.time)
              OR row_number() OVER (PARTITION BY car_id, rule, time ORDER BY _id) > 1 THEN 'logged'
            ELSE 'charged' END AS outcome
FROM matched m
