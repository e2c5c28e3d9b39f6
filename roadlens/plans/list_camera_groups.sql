SELECT name FROM camera_group
