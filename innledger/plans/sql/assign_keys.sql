-- Payments numbered by batch, then by code.
SELECT payment_code, if(payment_date < '2025-01-01', 1, 2) AS batch_no,
       row_number() OVER (ORDER BY payment_date >= '2025-01-01', payment_code) AS payment_key
FROM payments
