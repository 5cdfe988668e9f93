-- The bookings that can load if their guest exists and the calendar covers them.
-- uses: sound_hotels
SELECT *, check_out_date - check_in_date AS nights,
       round((total_price * 1000)::BIGINT // nights * 0.001, 2)::DECIMAL(12, 2) AS rate,
       least(year(booked_at), year(check_in_date)) AS first_year,
       greatest(year(booked_at), year(check_out_date)) AS last_year
FROM bookings
JOIN booking_statuses USING (status_code)
JOIN rooms USING (room_id)
JOIN room_types USING (room_type_code)
JOIN sound_hotels USING (hotel_code)
WHERE check_out_date > check_in_date
