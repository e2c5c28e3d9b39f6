-- Violations whose camera, car and rule all still exist.
SELECT v.* FROM violations v
WHERE v.camera IN (SELECT id FROM camera)
  AND v.car IN (SELECT id FROM cars)
  AND v.rule IN (SELECT id FROM rules)
