-- Live bookings that share a night in their room with an earlier one.
-- uses: live_bookings
SELECT DISTINCT b.booking_code, hotel_code, room_id AS old_room_id
FROM live_bookings b JOIN live_bookings earlier USING (room_id) JOIN rooms USING (room_id)
WHERE (earlier.booked_at, earlier.booking_code) < (b.booked_at, b.booking_code)
    AND greatest(b.check_in_date, earlier.check_in_date)
        < least(b.check_out_date, earlier.check_out_date)
