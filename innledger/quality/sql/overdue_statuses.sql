-- Stays that ended before 1 July 2025 and have no terminal status, per hotel and status.
SELECT hotel_code, status_code, count(*) AS bookings,
       sum(total_price)::DECIMAL(22, 2) AS open_revenue, min(check_out_date) AS oldest_check_out
FROM bookings JOIN rooms USING (room_id) LEFT JOIN booking_statuses USING (status_code)
WHERE check_out_date < DATE '2025-07-01' AND is_terminal IS NOT TRUE
GROUP BY ALL
