-- Next rules snapshot after the add-rule requests.
WITH req AS (
  SELECT request_id, submitted_at, rule.name AS name,
         CASE WHEN regexp_full_match(trim(rule.fine), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(rule.fine) AS DOUBLE) END AS fine
  FROM registry_requests WHERE lower(trim(kind)) = 'add_rule'
), ok AS (
  SELECT * FROM req
  WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM rules)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY submitted_at, request_id) = 1
)
SELECT id, name, fine FROM rules
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM rules)
       + row_number() OVER (ORDER BY submitted_at, request_id), name, fine
FROM ok
