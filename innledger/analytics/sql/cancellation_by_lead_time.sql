-- Cancellations per hotel category and band of lead time.
SELECT *, round(10000 * cancelled // total_bookings * 0.01, 1)::DECIMAL(4, 1)
    AS cancellation_rate_pct
FROM (
    SELECT category_code,
           CASE WHEN lead_days >= 90 THEN '90+' WHEN lead_days >= 30 THEN '30-89'
                WHEN lead_days >= 7 THEN '7-29' ELSE '0-6' END AS lead_band,
           count(*) AS total_bookings, count(*) FILTER (status_code = 'CANCELLED') AS cancelled,
           count(*) FILTER (status_code = 'NO_SHOW') AS no_shows,
           sum(if(status_code IN ('CANCELLED', 'NO_SHOW'), total_price, 0))::DECIMAL(22, 2)
               AS lost_revenue
    FROM (SELECT *, check_in_date - booked_at::DATE AS lead_days FROM bookings)
    JOIN rooms USING (room_id)
    JOIN hotels USING (hotel_code)
    GROUP BY ALL
)
