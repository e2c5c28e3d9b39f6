SELECT camera, car, rule, time, true AS cleared FROM violations
