-- Open balances of ended stays on 1 July 2025.
-- uses: live_bookings
SELECT hotel_code, ['1-30', '31-60', '61-90', '91+'][least((age + 29) // 30, 4)] AS days_overdue,
       count(*) AS bookings, sum(balance)::DECIMAL(22, 2) AS owed
FROM (
    SELECT room_id, DATE '2025-07-01' - check_out_date AS age, total_price - (
        SELECT coalesce(sum(if(is_refund, -amount, amount)), 0)
        FROM payments p
        WHERE p.booking_code = b.booking_code AND payment_date < '2025-07-01') AS balance
    FROM live_bookings b
)
JOIN rooms USING (room_id)
WHERE age > 0 AND balance > 0
GROUP BY ALL
