-- Charges at most ten minutes after an equal one.
SELECT payment_code, booking_code, amount, previous_payment_code, gap // 1000000 AS gap_seconds
FROM (
    SELECT *, lag(payment_code) OVER alike AS previous_payment_code,
           epoch_us(payment_date) - epoch_us(lag(payment_date) OVER alike) AS gap
    FROM payments
    WHERE NOT is_refund
    WINDOW alike AS (
        PARTITION BY booking_code, payment_method, amount ORDER BY payment_date, payment_code)
)
WHERE gap <= 600000000
