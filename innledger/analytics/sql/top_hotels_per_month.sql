-- The three leading hotels of each country and month.
-- uses: live_bookings
SELECT country_code, booking_month,
       (row_number() OVER (market ORDER BY gross_revenue DESC, hotel_code))::INTEGER
           AS revenue_rank,
       hotel_code, hotel_name, gross_revenue,
       round((gross_revenue * 1000000)::BIGINT
             // nullif((sum(gross_revenue) OVER market * 100)::BIGINT, 0) * 0.01, 1)
           ::DECIMAL(18, 1) AS share_pct
FROM (
    SELECT country_code, date_trunc('month', booked_at)::DATE AS booking_month, hotel_code,
           hotel_name, sum(total_price)::DECIMAL(22, 2) AS gross_revenue
    FROM live_bookings
    JOIN rooms USING (room_id)
    JOIN hotels USING (hotel_code)
    JOIN cities USING (city_code)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country_code, booking_month)
QUALIFY revenue_rank <= 3
