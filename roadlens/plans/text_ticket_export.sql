-- An eight-line ticket per violation detail row.
WITH d AS (
  SELECT c.location, car.id AS carid, car.color AS carcolor, car.first_sighted AS firstsighted,
       CASE WHEN car.car_image IS NULL OR car.car_image = '' THEN NULL
            ELSE 'car_images/' || car.car_image END AS carimage,
       car.license_number AS licensenumber,
       CASE WHEN car.license_image IS NULL OR car.license_image = '' THEN NULL
            ELSE 'license_images/' || car.license_image END AS licenseimage,
       car.num_rules_broken AS numrulesbroken, car.owner AS carowner,
       r.name AS rulename, r.fine AS rulefine, v.time, r.id AS ruleid
  FROM violations v
  JOIN camera c ON v.camera = c.id
JOIN cars car ON v.car = car.id
JOIN rules r ON v.rule = r.id
), f AS (
  SELECT d.*,
         coalesce(licensenumber, '') AS l, coalesce(rulename, '') AS r,
         CASE WHEN rulefine IS NULL THEN 'None'
              WHEN rulefine = floor(rulefine) AND abs(rulefine) < 1e16
                   THEN CAST(CAST(rulefine AS BIGINT) AS VARCHAR) || '.0'
              ELSE CAST(rulefine AS VARCHAR) END AS fi
  FROM d
)
SELECT carid AS car_id, ruleid AS rule_id, time,
       repeat('#', 40) || chr(10)
       || rpad('#  License Number', 39, ' ') || '#' || chr(10)
       || '#' || CASE WHEN length(l) >= 35 THEN l ELSE lpad(l, 35, ' ') END || '   #' || chr(10)
       || rpad('#  Rule Broken :', 39, ' ') || '#' || chr(10)
       || '#' || CASE WHEN length(r) >= 35 THEN r ELSE lpad(r, 35, ' ') END || '   #' || chr(10)
       || rpad('#  Fine :', 39, ' ') || '#' || chr(10)
       || '#' || CASE WHEN length(fi) >= 35 THEN fi ELSE lpad(fi, 35, ' ') END || '   #' || chr(10)
       || repeat('#', 40) || chr(10) AS ticket
FROM f
