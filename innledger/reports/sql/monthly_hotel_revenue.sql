-- Live bookings per hotel name and month. Means are divided as integers, to stay exact.
-- uses: live_bookings
SELECT hotel_name, date_trunc('month', booked_at)::DATE AS booking_month,
       count(*) AS total_bookings, sum(total_price)::DECIMAL(22, 2) AS gross_revenue,
       round((sum(total_price) * 10000000)::BIGINT // count(*) * 0.0000001, 6)::DECIMAL(18, 6)
           AS avg_booking_value,
       sum(nights)::BIGINT AS total_nights_sold
FROM live_bookings JOIN rooms USING (room_id) JOIN hotels USING (hotel_code)
GROUP BY ALL
