-- The rows of all ten stored tables as lists of text, with their keys.
-- uses: table_rules
SELECT target_table, v, v[1] AS key_value, list_select(v, alternate_places) AS alternate
FROM (
    SELECT 'countries', [unpack(COLUMNS(*)::VARCHAR)] FROM countries
    UNION ALL SELECT 'cities', [unpack(COLUMNS(*)::VARCHAR)] FROM cities
    UNION ALL SELECT 'hotel_categories', [unpack(COLUMNS(*)::VARCHAR)] FROM hotel_categories
    UNION ALL SELECT 'hotels', [unpack(COLUMNS(*)::VARCHAR)] FROM hotels
    UNION ALL SELECT 'room_types', [unpack(COLUMNS(*)::VARCHAR)] FROM room_types
    UNION ALL SELECT 'rooms', [unpack(COLUMNS(*)::VARCHAR)] FROM rooms
    UNION ALL SELECT 'booking_statuses', [unpack(COLUMNS(*)::VARCHAR)] FROM booking_statuses
    UNION ALL SELECT 'guests', [unpack(COLUMNS(*)::VARCHAR)] FROM guests
    UNION ALL SELECT 'bookings', [unpack(COLUMNS(*)::VARCHAR)] FROM bookings
    UNION ALL SELECT 'payments', [unpack(COLUMNS(*)::VARCHAR)] FROM payments
) stored(target_table, v)
JOIN table_rules USING (target_table)
