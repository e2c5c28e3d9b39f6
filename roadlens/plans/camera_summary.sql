-- Every camera with its location, feed and violation count, cleared ones included.
SELECT c.id, c.location, c.feed, count(v.camera) AS violation_count
FROM camera c LEFT JOIN violations v ON v.camera = c.id
GROUP BY c.id, c.location, c.feed
