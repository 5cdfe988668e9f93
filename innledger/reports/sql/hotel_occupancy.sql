-- Nights stayed per hotel and check-in month, against 30 nights for each active room.
-- uses: loaded_bookings
SELECT hotel_name, year(check_in_date)::SMALLINT AS year,
       rpad(monthname(check_in_date), 9, ' ') AS month_name, sum(nights)::BIGINT AS nights_booked,
       room_count,
       round(10000 * nights_booked // (30 * room_count) * 0.01, 1)::DECIMAL(18, 1)
           AS occupancy_rate_pct
FROM loaded_bookings
JOIN (SELECT hotel_code, count(*) AS room_count FROM rooms WHERE is_active GROUP BY ALL)
    USING (hotel_code)
WHERE status_code IN ('COMPLETED', 'CHECKED_IN')
GROUP BY hotel_code, 1, 2, 3, room_count
