-- The foreign keys of the operational tables.
SELECT * FROM (VALUES
    ('cities', 3, 'country_code', 'countries'),
    ('hotels', 3, 'city_code', 'cities'),
    ('hotels', 4, 'category_code', 'hotel_categories'),
    ('rooms', 2, 'hotel_code', 'hotels'),
    ('rooms', 4, 'room_type_code', 'room_types'),
    ('guests', 7, 'country_code', 'countries'),
    ('bookings', 2, 'guest_code', 'guests'),
    ('bookings', 3, 'room_id', 'rooms'),
    ('bookings', 8, 'status_code', 'booking_statuses'),
    ('payments', 2, 'booking_code', 'bookings')
) declared(target_table, place, column_name, parent_table)
