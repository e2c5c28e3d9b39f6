-- Distinct violations with the first failed check.
WITH d AS (SELECT DISTINCT * FROM violations),
c AS (SELECT d.*, count(*) OVER (PARTITION BY car, rule, time) AS n FROM d)
SELECT camera, car, rule, time, cleared,
       CASE WHEN car IS NULL OR rule IS NULL OR time IS NULL THEN 'null_key'
            WHEN n > 1 THEN 'conflict'
            WHEN camera IS NULL OR camera NOT IN (SELECT id FROM camera) THEN 'unknown_camera'
            WHEN car NOT IN (SELECT id FROM cars) THEN 'unknown_car'
            WHEN rule NOT IN (SELECT id FROM rules) THEN 'unknown_rule'
       END AS reason
FROM c
