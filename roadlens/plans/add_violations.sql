-- Next violations snapshot after the add-violation requests.
WITH req AS (
  SELECT request_id, submitted_at, violation.camera AS camera,
         CASE WHEN regexp_full_match(trim(violation.car), '[+-]?[0-9]{1,18}') THEN CAST(trim(violation.car) AS BIGINT) END AS car, CASE WHEN regexp_full_match(trim(violation.rule), '[+-]?[0-9]{1,18}') THEN CAST(trim(violation.rule) AS BIGINT) END AS rule, CASE WHEN regexp_full_match(trim(violation.time), '[0-9]{1,11}')
                 THEN timezone('UTC', make_timestamp(CAST(trim(violation.time) AS BIGINT) * 1000000))
            WHEN regexp_full_match(trim(violation.time), '[0-9]{12,14}')
                 THEN timezone('UTC', make_timestamp(CAST(trim(violation.time) AS BIGINT) * 1000))
            WHEN regexp_full_match(trim(violation.time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN timezone('UTC', try_strptime(trim(violation.time), '%Y-%m-%d %H:%M:%S'))
       END AS time
  FROM registry_requests WHERE lower(trim(kind)) = 'add_violation'
), ok AS (
  SELECT * FROM req r
  WHERE car IS NOT NULL AND rule IS NOT NULL AND time IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM violations v WHERE v.car = r.car AND v.rule = r.rule AND v.time = r.time)
  QUALIFY row_number() OVER (PARTITION BY car, rule, time ORDER BY submitted_at, request_id) = 1
)
SELECT camera, car, rule, time, cleared FROM violations
UNION ALL
SELECT camera, car, rule, time, false FROM ok
