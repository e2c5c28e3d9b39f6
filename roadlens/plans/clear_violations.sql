-- Next violations snapshot after the clear requests.
WITH keys AS (
  SELECT DISTINCT car, rule, time FROM (
    SELECT CASE WHEN regexp_full_match(trim(violation.car), '[+-]?[0-9]{1,18}') THEN CAST(trim(violation.car) AS BIGINT) END AS car, CASE WHEN regexp_full_match(trim(violation.rule), '[+-]?[0-9]{1,18}') THEN CAST(trim(violation.rule) AS BIGINT) END AS rule, CASE WHEN regexp_full_match(trim(violation.time), '[0-9]{1,11}')
                 THEN timezone('UTC', make_timestamp(CAST(trim(violation.time) AS BIGINT) * 1000000))
            WHEN regexp_full_match(trim(violation.time), '[0-9]{12,14}')
                 THEN timezone('UTC', make_timestamp(CAST(trim(violation.time) AS BIGINT) * 1000))
            WHEN regexp_full_match(trim(violation.time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN timezone('UTC', try_strptime(trim(violation.time), '%Y-%m-%d %H:%M:%S'))
       END AS time
    FROM registry_requests WHERE lower(trim(kind)) = 'clear_violation')
  WHERE car IS NOT NULL AND rule IS NOT NULL AND time IS NOT NULL
)
SELECT v.camera, v.car, v.rule, v.time,
       CASE WHEN k.car IS NOT NULL THEN true ELSE v.cleared END AS cleared
FROM violations v LEFT JOIN keys k ON v.car = k.car AND v.rule = k.rule AND v.time = k.time
