SELECT DISTINCT color FROM cars
