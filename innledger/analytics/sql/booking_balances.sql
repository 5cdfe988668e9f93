-- Each booking code's amount due against its payments.
SELECT *, CASE WHEN status_code IS NULL THEN 'no_booking'
               ELSE ['overpaid', 'settled', 'owed'][sign(balance) + 2] END AS balance_state
FROM (
    SELECT booking_code, status_code,
           if(status_code NOT IN ('CANCELLED', 'NO_SHOW'), total_price, 0)::DECIMAL(12, 2)
               AS amount_due,
           sum(if(NOT is_refund, amount, 0))::DECIMAL(22, 2) AS paid,
           sum(if(is_refund, amount, 0))::DECIMAL(22, 2) AS refunded,
           (amount_due - paid + refunded)::DECIMAL(22, 2) AS balance,
           max(payment_date) AS last_payment_at
    FROM bookings FULL JOIN payments USING (booking_code)
    GROUP BY 1, status_code, total_price
)
