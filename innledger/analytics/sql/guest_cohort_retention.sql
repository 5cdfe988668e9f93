-- Completed stays by their guest's first month and the months since.
WITH stays AS (
    SELECT *, date_trunc('month', min(check_in_date) OVER (PARTITION BY guest_code))::DATE
        AS cohort_month
    FROM bookings
    WHERE status_code = 'COMPLETED'
)
SELECT cohort_month, date_diff('month', cohort_month, check_in_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT guest_code) AS active_guests,
       sum(total_price)::DECIMAL(22, 2) AS revenue,
       round(10000 * active_guests // cohort_size * 0.01, 1)::DECIMAL(4, 1) AS retention_pct
FROM stays
JOIN (SELECT cohort_month, count(DISTINCT guest_code) AS cohort_size FROM stays GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, 3
