SELECT _id, violation_type,
       CASE WHEN violation_type = 'Red Light Crossing' THEN 1000.0 ELSE 2000.0 END AS fine,
       CASE WHEN violation_type = 'Red Light Crossing' THEN 'Mandatory stop violation'
            ELSE 'Wrong-way driving violation' END AS description
FROM violation_events
