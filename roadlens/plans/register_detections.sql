-- One new car and open violation per event, ids in detected_at (unknown last) then _id order.
WITH e AS (
  SELECT *, timezone('UTC', TRY_CAST(trim(detected_at) AS TIMESTAMP)) AS dt FROM violation_events
), n AS (
  SELECT e.*, (SELECT coalesce(max(id), 1) FROM cars)
              + row_number() OVER (ORDER BY dt ASC NULLS LAST, _id) AS car_id
  FROM e
)
SELECT _id AS event_id, car_id, 'car_' || CAST(car_id AS VARCHAR) || '.png' AS car_image,
       coalesce(license_plate, '') AS license_number, camera_id AS camera,
       CAST(CASE WHEN violation_type = 'Wrong Direction' THEN 3 ELSE 1 END AS BIGINT) AS rule,
       timezone('UTC', make_timestamp(CAST(round(timestamp * 1000000.0) AS BIGINT))) AS time,
       false AS cleared
FROM n
