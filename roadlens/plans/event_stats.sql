SELECT count(*) AS total,
       count(*) FILTER (WHERE violation_type = 'Red Light Crossing') AS red_light,
       count(*) FILTER (WHERE violation_type = 'Wrong Direction') AS wrong_direction,
       count(DISTINCT camera_id) AS cameras_active
FROM violation_events
