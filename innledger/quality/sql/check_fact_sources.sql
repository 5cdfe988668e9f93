-- Why bookings and payments would not load.
-- uses: sound_hotels
WITH faults AS (
    SELECT booking_code, unnest([
        if(r.room_id IS NULL, 'room', NULL),
        if(r.room_id IS NOT NULL AND h.hotel_code IS NULL, 'hotel', NULL),
        if(r.room_id IS NOT NULL AND t.room_type_code IS NULL, 'room_type', NULL),
        if(guest_code NOT IN (SELECT guest_code FROM guests), 'guest', NULL),
        if(status_code NOT IN (SELECT status_code FROM booking_statuses), 'status', NULL),
        if(check_out_date <= check_in_date, 'date_order', NULL),
        if(year(booked_at) BETWEEN 2023 AND 2027 AND year(check_in_date) BETWEEN 2023 AND 2027
           AND year(check_out_date) BETWEEN 2023 AND 2027, NULL, 'calendar')
    ]) AS reason
    FROM bookings b
    LEFT JOIN rooms r ON r.room_id = b.room_id
    LEFT JOIN sound_hotels h ON h.hotel_code = r.hotel_code
    LEFT JOIN room_types t ON t.room_type_code = r.room_type_code
)
SELECT 'bookings' AS source_table, booking_code AS row_code, reason
FROM faults WHERE reason IS NOT NULL
UNION ALL
SELECT 'payments', payment_code, reason
FROM payments JOIN faults USING (booking_code) WHERE reason IN ('room', 'hotel', 'guest')
UNION ALL
SELECT 'payments', payment_code, 'booking' FROM payments ANTI JOIN bookings USING (booking_code)
UNION ALL
SELECT 'payments', payment_code, 'calendar'
FROM payments WHERE year(payment_date) NOT BETWEEN 2023 AND 2027
