SELECT camera, car, rule, time, cleared FROM violations WHERE false
