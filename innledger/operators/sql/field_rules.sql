-- The declared columns of the operational tables, restated apart from the library's own.
-- A column is its name, its type or length limit, and "?" if it may be null.
SELECT target_table, place, parts[1] AS column_name, parts[2] AS kind, len(parts) = 2 AS required
FROM (
    SELECT target_table, generate_subscripts(columns, 1) AS place,
           string_split(unnest(columns), ' ') AS parts
    FROM (VALUES
        ('countries', ['country_code 2', 'country_name 100']),
        ('cities', ['city_code 10', 'city_name 100', 'country_code 2']),
        ('hotel_categories', ['category_code 10', 'category_name 50', 'stars smallint ?']),
        ('hotels', ['hotel_code 10', 'hotel_name 150', 'city_code 10', 'category_code 10',
                    'address 255 ?', 'phone 30 ?', 'email 100 ?', 'check_in_time time',
                    'check_out_time time']),
        ('room_types', ['room_type_code 10', 'type_name 50', 'max_guests smallint',
                        'description text ?']),
        ('rooms', ['room_id bigint', 'hotel_code 10', 'room_number 10', 'room_type_code 10',
                   'floor smallint ?', 'price_per_night price', 'is_active boolean']),
        ('booking_statuses', ['status_code 20', 'status_name 50', 'is_terminal boolean']),
        ('guests', ['guest_code 20', 'first_name 80', 'last_name 80', 'email 100', 'phone 30 ?',
                    'date_of_birth date ?', 'country_code 2 ?', 'loyalty_points int',
                    'registered_at timestamp']),
        ('bookings', ['booking_code 20', 'guest_code 20', 'room_id bigint', 'check_in_date date',
                      'check_out_date date', 'guests_count smallint', 'total_price money',
                      'status_code 20', 'booked_at timestamp', 'notes text ?']),
        ('payments', ['payment_code 30', 'booking_code 20', 'amount money', 'payment_method 30',
                      'payment_date timestamp', 'is_refund boolean', 'notes text ?'])
    ) declared(target_table, columns)
)
