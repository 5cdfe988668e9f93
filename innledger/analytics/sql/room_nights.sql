-- Each night of 2024 for each active room, and whether it is free.
-- uses: live_bookings
SELECT *, NOT EXISTS (
    FROM live_bookings b
    WHERE b.room_id = r.room_id AND check_in_date <= stay_date AND stay_date < check_out_date
) AS is_free
FROM (
    SELECT *, DATE '2024-01-01' + unnest(range(366))::INTEGER AS stay_date
    FROM rooms
    WHERE is_active
) r
