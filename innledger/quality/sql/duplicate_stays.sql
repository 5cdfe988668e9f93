-- Live bookings that repeat the guest, room and dates of an earlier one.
SELECT booking_code,
       first_value(booking_code) OVER (same_stay ORDER BY booked_at, booking_code) AS original_code,
       guest_code, room_id, check_in_date, check_out_date, total_price,
       count(*) OVER same_stay AS times_booked
FROM bookings
WHERE status_code NOT IN ('CANCELLED', 'NO_SHOW')
WINDOW same_stay AS (PARTITION BY guest_code, room_id, check_in_date, check_out_date)
QUALIFY booking_code <> original_code
