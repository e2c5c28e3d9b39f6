-- Open violations and their fines per camera group.
SELECT c.cam_group, count(*) AS open_count, coalesce(sum(r.fine), 0.0) AS fine_total
FROM violations v
JOIN camera c ON v.camera = c.id
JOIN rules r ON v.rule = r.id
WHERE NOT coalesce(v.cleared, false)
GROUP BY c.cam_group
