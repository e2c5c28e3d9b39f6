-- Top 10 registered cars by violation count, ties by id.
WITH counts AS (
  SELECT car, count(*) AS violation_count FROM violations GROUP BY car
)
SELECT CAST(row_number() OVER (ORDER BY n.violation_count DESC, c.id) AS INTEGER) AS rank,
       c.id AS car_id, c.license_number, c.owner, n.violation_count
FROM counts n JOIN cars c ON c.id = n.car
ORDER BY n.violation_count DESC, c.id
LIMIT 10
