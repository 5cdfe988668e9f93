-- Cancelled bookings per hotel name and room type.
SELECT *, round(10000 * cancelled // total_bookings * 0.01, 1)::DECIMAL(4, 1)
    AS cancellation_rate_pct
FROM (
    SELECT hotel_name, type_name AS room_type, count(*) AS total_bookings,
           count_if(status_code = 'CANCELLED')::BIGINT AS cancelled
    FROM bookings
    JOIN rooms USING (room_id)
    JOIN hotels USING (hotel_code)
    JOIN room_types USING (room_type_code)
    GROUP BY ALL
)
