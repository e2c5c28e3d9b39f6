-- Next cars snapshot after the add-car requests.
WITH req AS (
  SELECT request_id, submitted_at, car,
         CASE WHEN regexp_full_match(trim(car.id), '[0-9]{1,18}') THEN CAST(trim(car.id) AS BIGINT) END AS cid
  FROM registry_requests WHERE lower(trim(kind)) = 'add_car'
), ok AS (
  SELECT * FROM req
  WHERE cid IS NOT NULL AND cid NOT IN (SELECT id FROM cars)
  QUALIFY row_number() OVER (PARTITION BY cid ORDER BY submitted_at, request_id) = 1
)
SELECT id, color, first_sighted, license_image, license_number, car_image, num_rules_broken, owner
FROM cars
UNION ALL
SELECT cid, coalesce(car.color, ''), CAST(NULL AS VARCHAR),
       coalesce(regexp_extract(car.license_image, '[^/]*$', 0), ''),
       coalesce(car.license_number, ''),
       coalesce(regexp_extract(car.car_image, '[^/]*$', 0), ''),
       CAST(0 AS BIGINT), coalesce(car.owner, '')
FROM ok
