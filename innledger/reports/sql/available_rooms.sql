-- Active rooms without a live stay in the first week of June 2024.
-- uses: live_bookings
SELECT hotel_name, room_number, type_name AS room_type, price_per_night, floor
FROM (FROM rooms WHERE is_active)
ANTI JOIN (FROM live_bookings WHERE check_in_date < '2024-06-07' AND check_out_date > '2024-06-01')
    USING (room_id)
JOIN hotels USING (hotel_code)
JOIN room_types USING (room_type_code)
