-- Every pair of live stays in one room, kept if they share a night.
-- uses: live_bookings
SELECT room_id, a.booking_code AS booking_a, b.booking_code AS booking_b,
       greatest(a.check_in_date, b.check_in_date) AS overlap_start,
       (least(a.check_out_date, b.check_out_date) - overlap_start)::INTEGER AS overlap_nights,
       a.guest_code = b.guest_code AS same_guest
FROM live_bookings a JOIN live_bookings b USING (room_id)
WHERE booking_a < booking_b AND overlap_nights > 0
