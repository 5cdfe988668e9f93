-- Occupancy and rates from one row per night sold.
-- uses: live_bookings
WITH sold AS (
    SELECT room_id, total_price::DOUBLE / nights AS share,
           check_in_date + unnest(range(nights))::INTEGER AS night
    FROM live_bookings
    WHERE status_code IN ('COMPLETED', 'CHECKED_IN') AND nights > 0
),
monthly AS (
    SELECT hotel_code, date_trunc('month', night)::DATE AS month_start, count(*) AS sold_nights,
           count(DISTINCT (room_id, night)) AS occupied_nights,
           max(active_rooms * day(last_day(night))) AS available_nights, sum(share) AS revenue
    FROM sold
    JOIN (SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY hotel_code) AS active_rooms
          FROM rooms) USING (room_id)
    WHERE year(night) BETWEEN 2023 AND 2027
    GROUP BY ALL
)
SELECT *, 100 * occupied_nights / nullif(available_nights, 0) AS occupancy_pct,
       revenue / sold_nights AS average_daily_rate,
       revenue / nullif(available_nights, 0) AS revenue_per_available_room
FROM monthly
