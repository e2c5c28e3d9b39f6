SELECT camera, CAST(timezone('UTC', time) AS DATE) AS day, rule, count(*) AS violation_count
FROM violations WHERE time IS NOT NULL
GROUP BY ALL
