-- Every non-null licence number (the empty prefix matches all).
SELECT license_number FROM cars WHERE starts_with(license_number, '')
