-- Consecutive room nights that the same set of bookings holds.
-- uses: live_bookings
SELECT room_id, min(night) AS first_night, count(*)::INTEGER AS nights, len(holders) AS bookings
FROM (
    SELECT *, night - (row_number() OVER (PARTITION BY holders ORDER BY night))::INTEGER AS stretch
    FROM (
        SELECT room_id, night, list(booking_code ORDER BY booking_code) AS holders
        FROM (SELECT *, check_in_date + unnest(range(nights))::INTEGER AS night FROM live_bookings)
        GROUP BY ALL
    )
    WHERE len(holders) > 1
)
GROUP BY room_id, holders, stretch
