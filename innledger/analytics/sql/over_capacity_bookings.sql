-- Live bookings that overfill their room.
-- uses: live_bookings
WITH sized AS (FROM rooms JOIN room_types USING (room_type_code))
SELECT booking_code, hotel_code, room_type_code, guests_count, max_guests,
       guests_count::INTEGER - max_guests AS excess,
       (SELECT count(*) FROM sized other WHERE other.hotel_code = own.hotel_code
           AND other.is_active AND other.max_guests >= guests_count) AS larger_rooms
FROM live_bookings JOIN sized own USING (room_id)
WHERE guests_count > max_guests
