-- Rules that the stored rows break; their keys are taken to be unique and required values present.
-- uses: stored_rows, field_rules, parent_rules
SELECT target_table AS table_name, 'length ' || column_name AS rule, key_value AS value,
       1::BIGINT AS "rows"
FROM stored_rows JOIN field_rules USING (target_table)
WHERE length(v[place]) > try_cast(kind AS INTEGER)
UNION ALL
SELECT c.target_table, 'foreign_key ' || column_name, c.v[place], count(*)
FROM stored_rows c JOIN parent_rules USING (target_table)
ANTI JOIN stored_rows p ON p.target_table = parent_table AND p.key_value = c.v[place]
WHERE c.v[place] IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, 'unique ' || names, value, count(*) FROM (
    SELECT 'countries', 'country_name', country_name FROM countries
    UNION ALL SELECT 'cities', 'city_name country_code',
        to_json(struct_pack(city_name, country_code))::VARCHAR FROM cities
    UNION ALL SELECT 'hotel_categories', 'category_name', category_name FROM hotel_categories
    UNION ALL SELECT 'room_types', 'type_name', type_name FROM room_types
    UNION ALL SELECT 'rooms', 'hotel_code room_number',
        to_json(struct_pack(hotel_code, room_number))::VARCHAR FROM rooms
    UNION ALL SELECT 'booking_statuses', 'status_name', status_name FROM booking_statuses
    UNION ALL SELECT 'guests', 'email', email FROM guests
) alternates(table_name, names, value)
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'check ' || name, value, 1 FROM (
    SELECT 'hotel_categories', 'stars', category_code FROM hotel_categories
        WHERE stars < 1 OR stars > 5
    UNION ALL SELECT 'room_types', 'max_guests', room_type_code FROM room_types WHERE max_guests < 1
    UNION ALL SELECT 'rooms', 'price_per_night', room_id::VARCHAR FROM rooms
        WHERE price_per_night <= 0
    UNION ALL SELECT 'guests', 'loyalty_points', guest_code FROM guests WHERE loyalty_points < 0
    UNION ALL SELECT 'bookings', 'guests_count', booking_code FROM bookings WHERE guests_count < 1
    UNION ALL SELECT 'bookings', 'total_price', booking_code FROM bookings WHERE total_price < 0
    UNION ALL SELECT 'bookings', 'date_order', booking_code FROM bookings
        WHERE check_out_date <= check_in_date
    UNION ALL SELECT 'payments', 'amount', payment_code FROM payments WHERE amount <= 0
    UNION ALL SELECT 'payments', 'payment_method', payment_code FROM payments WHERE payment_method
        NOT IN ('credit_card', 'debit_card', 'cash', 'bank_transfer', 'online_wallet')
) failures(table_name, name, value)
