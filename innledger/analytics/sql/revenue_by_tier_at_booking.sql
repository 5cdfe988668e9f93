-- Bookings per month and the tier of their guest's last state before them.
-- uses: guest_states
SELECT date_trunc('month', booked_at)::DATE AS booking_month,
       coalesce(s.loyalty_tier, 'Unknown') AS loyalty_tier, count(*) AS total_bookings,
       count(DISTINCT b.guest_code) AS unique_guests,
       sum(total_price)::DECIMAL(22, 2) AS total_revenue
FROM bookings b
ASOF LEFT JOIN (
    FROM guest_states
    QUALIFY row_number() OVER (
        PARTITION BY guest_code, changed_at ORDER BY update_id DESC NULLS LAST) = 1
) s ON s.guest_code = b.guest_code AND booked_at >= changed_at
GROUP BY ALL
