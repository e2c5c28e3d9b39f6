-- Details of cleared violations, all cameras.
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
WHERE v.cleared
