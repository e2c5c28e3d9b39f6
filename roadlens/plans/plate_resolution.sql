-- Best cleaned OCR reading per event.
WITH best AS (
  SELECT event_id, first(n ORDER BY confidence DESC, seq) AS plate
  FROM (SELECT event_id, seq, confidence, regexp_replace(translate(text, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS n
        FROM (SELECT DISTINCT * FROM plate_readings) WHERE confidence >= 0.3)
  WHERE length(n) BETWEEN 3 AND 15
  GROUP BY event_id
)
SELECT e._id AS event_id, b.plate FROM violation_events e LEFT JOIN best b ON b.event_id = e._id
