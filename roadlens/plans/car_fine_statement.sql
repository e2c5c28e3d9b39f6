-- Open violations and fines per registered car.
SELECT c.id AS car_id, c.license_number, c.owner, count(*) AS open_count,
       coalesce(sum(r.fine), 0.0) AS fine_total,
       list({'time': v.time, 'location': k.location, 'rule': r.name, 'fine': r.fine}
            ORDER BY v.time NULLS LAST, r.name NULLS LAST, k.location NULLS LAST, r.fine NULLS LAST) AS items
FROM violations v JOIN cars c ON c.id = v.car JOIN rules r ON r.id = v.rule JOIN camera k ON k.id = v.camera
WHERE NOT coalesce(v.cleared, false)
GROUP BY c.id, c.license_number, c.owner
