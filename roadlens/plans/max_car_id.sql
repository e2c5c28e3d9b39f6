SELECT coalesce(max(id), 1) AS max_id FROM cars
