-- Stored plate when present, else the OCR plate, with its source.
WITH best AS (
  SELECT event_id, first(n ORDER BY confidence DESC, seq) AS plate
  FROM (SELECT event_id, seq, confidence, regexp_replace(translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS n
        FROM (SELECT DISTINCT * FROM plate_readings) WHERE confidence >= 0.3)
  WHERE length(n) BETWEEN 3 AND 15
  GROUP BY event_id
)
SELECT e._id,
       CASE WHEN e.license_plate IS NOT NULL AND e.license_plate <> '' THEN e.license_plate ELSE b.plate END AS plate,
       CASE WHEN e.license_plate IS NOT NULL AND e.license_plate <> '' THEN 'stored'
            WHEN b.plate IS NOT NULL THEN 'ocr' END AS plate_source
FROM violation_events e LEFT JOIN best b ON b.event_id = e._id
