-- Cars with their number of violations and first sighting taken from the log.
SELECT c.id, c.color,
       coalesce(nullif(c.first_sighted, ''),
                (SELECT first(v.camera ORDER BY v.time, v.camera) FROM violations v
                 WHERE v.car = c.id AND v.time IS NOT NULL AND v.camera IS NOT NULL)) AS first_sighted,
       c.license_image, c.license_number, c.car_image,
       (SELECT count(*) FROM violations v WHERE v.car = c.id) AS num_rules_broken, c.owner
FROM cars c
