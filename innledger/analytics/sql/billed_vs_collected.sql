-- Value booked and net cash per hotel and month.
-- uses: loaded_bookings, loaded_payments
SELECT *, (sum(billed - collected) OVER (PARTITION BY hotel_code ORDER BY month_start))
    ::DECIMAL(22, 2) AS running_gap
FROM (
    SELECT hotel_code, date_trunc('month', moment)::DATE AS month_start,
           sum(due)::DECIMAL(22, 2) AS billed, sum(cash)::DECIMAL(22, 2) AS collected
    FROM (
        SELECT hotel_code, booked_at, total_price, 0 FROM loaded_bookings
        WHERE status_code NOT IN ('CANCELLED', 'NO_SHOW')
        UNION ALL SELECT hotel_code, payment_date, 0, net_amount FROM loaded_payments
    ) entries(hotel_code, moment, due, cash)
    GROUP BY ALL
)
