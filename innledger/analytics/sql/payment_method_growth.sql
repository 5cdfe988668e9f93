-- Each method's month beside the same month a year before.
WITH monthly AS (
    SELECT payment_method, date_trunc('month', payment_date)::DATE AS month_start,
           sum(if(is_refund, -amount, amount))::DECIMAL(22, 2) AS net
    FROM payments
    GROUP BY ALL
)
SELECT m.payment_method, m.month_start, m.net AS net_revenue,
       round((m.net * 1000000)::BIGINT
             // nullif((sum(m.net) OVER (PARTITION BY m.month_start) * 100)::BIGINT, 0) * 0.01, 1)
           ::DECIMAL(22, 1) AS share_pct,
       p.net AS prior_year_revenue,
       round(((m.net - p.net) * 1000000)::BIGINT // if(p.net > 0, (p.net * 100)::BIGINT, NULL)
             * 0.01, 1)::DECIMAL(22, 1) AS growth_pct
FROM monthly m
LEFT JOIN monthly p ON p.payment_method = m.payment_method
    AND p.month_start + INTERVAL 1 YEAR = m.month_start
