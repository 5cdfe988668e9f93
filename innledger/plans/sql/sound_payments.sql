-- The payments that can load if their booking's guest exists and the calendar covers them.
-- uses: sound_hotels
SELECT p.*, if(is_refund, -amount, amount) AS net_amount, guest_code, hotel_code, booked_at
FROM payments p
JOIN bookings USING (booking_code)
JOIN rooms USING (room_id)
JOIN sound_hotels USING (hotel_code)
