-- The booking facts of a single run, with codes in place of keys.
-- uses: loaded_bookings
SELECT booking_code, hotel_code, room_type_code, guest_code,
       strftime(booked_at, '%Y%m%d')::INTEGER AS booked_date_key,
       strftime(check_in_date, '%Y%m%d')::INTEGER AS check_in_date_key,
       strftime(check_out_date, '%Y%m%d')::INTEGER AS check_out_date_key,
       status_code, nights::SMALLINT AS nights, guests_count, total_price,
       rate AS avg_price_per_night
FROM loaded_bookings
