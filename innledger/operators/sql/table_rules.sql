-- Each table's step in a parents-first load, and the places of its alternate key.
SELECT * FROM (VALUES
    ('countries', 1, [2]),
    ('hotel_categories', 1, [2]),
    ('room_types', 1, [2]),
    ('booking_statuses', 1, [2]),
    ('cities', 2, [2, 3]),
    ('guests', 2, [4]),
    ('hotels', 3, NULL),
    ('rooms', 4, [2, 3]),
    ('bookings', 5, NULL),
    ('payments', 6, NULL)
) declared(target_table, step, alternate_places)
