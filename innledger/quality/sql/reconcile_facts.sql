-- Source rows and money per month, and the part of them that loads.
-- uses: loaded_bookings, loaded_payments
SELECT source_table, date_trunc('month', moment)::DATE AS month_start,
       count(*) AS source_rows, sum(amount)::DECIMAL(22, 2) AS source_amount,
       count(*) FILTER (loads) AS fact_rows,
       sum(if(loads, amount, 0))::DECIMAL(22, 2) AS fact_amount,
       count(*) FILTER (NOT loads) AS missing_rows,
       sum(if(loads, 0, amount))::DECIMAL(22, 2) AS missing_amount
FROM (
    SELECT 'bookings', booked_at, total_price,
           booking_code IN (SELECT booking_code FROM loaded_bookings)
    FROM bookings
    UNION ALL
    SELECT 'payments', payment_date, if(is_refund, -amount, amount),
           payment_code IN (SELECT payment_code FROM loaded_payments)
    FROM payments
) entries(source_table, moment, amount, loads)
GROUP BY ALL
