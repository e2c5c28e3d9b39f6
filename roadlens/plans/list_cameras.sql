-- All cameras (no group given).
SELECT id, location, feed FROM camera
