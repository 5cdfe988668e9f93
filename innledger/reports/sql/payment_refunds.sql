-- Each method's payments beside its refunds.
WITH sides AS (
    SELECT payment_method, is_refund, count(*) AS n, sum(amount)::DECIMAL(22, 2) AS money
    FROM payments
    GROUP BY ALL
)
SELECT payment_method, coalesce(paid.n, 0) AS total_payments, paid.money AS total_collected,
       coalesce(back.n, 0) AS total_refunds, back.money AS total_refunded,
       round((back.money * 10000000)::BIGINT // nullif((paid.money * 100)::BIGINT, 0) * 0.001, 2)
           ::DECIMAL(22, 2) AS refund_rate_pct
FROM (FROM sides WHERE NOT is_refund) paid
FULL JOIN (FROM sides WHERE is_refund) back USING (payment_method)
