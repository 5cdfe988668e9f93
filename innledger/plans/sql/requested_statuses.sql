-- The last known status delivered for each booking.
-- uses: delivered_bookings
SELECT booking_code, arg_max(status_code, record_id) AS requested
FROM delivered_bookings SEMI JOIN booking_statuses USING (status_code)
GROUP BY ALL
