-- Event and car pairs with equal, non-empty normalised plates.
WITH e AS (
  SELECT _id AS event_id,
         regexp_replace(translate(license_plate, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS plate
  FROM violation_events
), c AS (
  SELECT id AS car_id, owner,
         regexp_replace(translate(license_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS plate
  FROM cars
)
SELECT e.event_id, c.car_id, e.plate, c.owner
FROM e JOIN c ON e.plate = c.plate
WHERE length(e.plate) > 0
