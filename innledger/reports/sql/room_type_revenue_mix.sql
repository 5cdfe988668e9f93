-- Loaded bookings per room type, with its share of all their revenue.
-- uses: loaded_bookings
SELECT type_name, count(*) AS bookings, sum(nights)::BIGINT AS total_nights,
       sum(total_price)::DECIMAL(22, 2) AS total_revenue,
       round((sum(rate) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(12, 2) AS avg_nightly_rate,
       round((sum(total_price) * 1000000)::BIGINT
             // (SELECT nullif((sum(total_price) * 100)::BIGINT, 0) FROM loaded_bookings) * 0.01, 1)
           ::DECIMAL(18, 1) AS revenue_share_pct
FROM loaded_bookings
GROUP BY type_name
