-- Each booking tested against each of the five reading days.
-- uses: live_bookings
SELECT *, round(10000 * bookings_on_books // final_bookings * 0.01, 1)::DECIMAL(4, 1) AS pace_pct
FROM (
    SELECT hotel_code, stay_month, days_before,
           count(*) FILTER (booked_at < stay_month - days_before) AS bookings_on_books,
           sum(if(booked_at < stay_month - days_before, total_price, 0))::DECIMAL(22, 2)
               AS revenue_on_books,
           count(*) AS final_bookings
    FROM (
        SELECT *, date_trunc('month', check_in_date)::DATE AS stay_month,
               unnest([90, 60, 30, 7, 0]) AS days_before
        FROM live_bookings JOIN rooms USING (room_id)
    )
    GROUP BY ALL
)
