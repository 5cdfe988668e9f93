-- Completed stays per quarter, country and category, straight from the operational tables.
-- uses: loaded_bookings
SELECT year(check_in_date)::SMALLINT AS year, quarter(check_in_date)::SMALLINT AS quarter,
       country_name, category_name, count(*) AS bookings,
       sum(total_price)::DECIMAL(22, 2) AS total_revenue, sum(nights)::BIGINT AS total_nights,
       round((sum(rate) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(12, 2) AS avg_nightly_rate
FROM loaded_bookings
WHERE status_code = 'COMPLETED' AND is_terminal
GROUP BY ALL
