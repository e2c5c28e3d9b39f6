-- Cleaned plate per car and how many other cars share it.
WITH d AS (
  SELECT id, license_number,
         regexp_replace(translate(license_number, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^A-Z0-9]', '', 'g') AS n
  FROM cars
), p AS (
  SELECT id, license_number, CASE WHEN length(n) BETWEEN 3 AND 15 THEN n END AS plate_clean FROM d
)
SELECT id, license_number, plate_clean,
       CASE WHEN plate_clean IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY plate_clean) - 1 END AS shared_with
FROM p
