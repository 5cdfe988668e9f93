-- Bookings per tier of the guest version that each was loaded with.
-- uses: replayed_booking_facts
SELECT loyalty_tier, count(DISTINCT guest_code) AS unique_guests, count(*) AS total_bookings,
       round(1000 * total_bookings // unique_guests * 0.001, 2)::DECIMAL(18, 2)
           AS avg_bookings_per_guest,
       sum(total_price)::DECIMAL(22, 2) AS total_revenue,
       round((total_revenue * 1000)::BIGINT // total_bookings * 0.001, 2)::DECIMAL(12, 2)
           AS avg_booking_value
FROM replayed_booking_facts
GROUP BY loyalty_tier
