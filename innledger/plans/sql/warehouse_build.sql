-- The audit counts of a first load.
-- uses: sound_hotels, loaded_bookings, loaded_payments
SELECT 'dim_date' AS table_name, DATE '2028-01-01' - DATE '2023-01-01' AS row_count
UNION ALL SELECT 'dim_location', count(*) FROM cities SEMI JOIN countries USING (country_code)
UNION ALL SELECT 'dim_hotel', count(*) FROM sound_hotels
UNION ALL SELECT 'dim_room_type', count(*) FROM room_types
UNION ALL SELECT unnest(['dim_guest', 'dim_guest_current']), count(*) FROM guests
UNION ALL SELECT 'dim_payment_method', count(DISTINCT payment_method) FROM payments
UNION ALL SELECT 'dim_booking_status', count(*) FROM booking_statuses
UNION ALL SELECT 'bridge_booking_guests', count(*) FROM bookings SEMI JOIN guests USING (guest_code)
UNION ALL SELECT 'fact_bookings', count(*) FROM loaded_bookings
UNION ALL SELECT 'fact_payments', count(*) FROM loaded_payments
