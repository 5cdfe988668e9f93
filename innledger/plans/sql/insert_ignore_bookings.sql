-- The stored bookings, and the first valid record of each other code.
-- uses: delivered_bookings
SELECT *, NULL::BIGINT AS source_record_id FROM bookings
UNION ALL
SELECT * FROM delivered_bookings ANTI JOIN bookings USING (booking_code)
QUALIFY record_id = min(record_id) OVER (PARTITION BY booking_code)
