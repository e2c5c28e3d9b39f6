-- Next camera snapshot after the add-camera requests.
WITH req AS (
  SELECT request_id, submitted_at, camera, camera.id AS cid
  FROM registry_requests WHERE lower(trim(kind)) = 'add_camera'
), ok AS (
  SELECT * FROM req
  WHERE cid IS NOT NULL AND cid NOT IN (SELECT id FROM camera)
  QUALIFY row_number() OVER (PARTITION BY cid ORDER BY submitted_at, request_id) = 1
)
SELECT id, location, coordinate_x, coordinate_y, feed, cam_group FROM camera
UNION ALL
SELECT cid, camera.location,
       CASE WHEN regexp_full_match(trim(camera.x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(trim(camera.x) AS DOUBLE) END,
       CASE WHEN regexp_full_match(trim(camera.y), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(trim(camera.y) AS DOUBLE) END,
       regexp_extract(camera.feed, '[^/]*$', 0), camera."group"
FROM ok
