-- Completed stays rolled up from hotel to city, country and all.
-- uses: loaded_bookings
SELECT year(check_in_date)::SMALLINT AS year,
       CASE grouping(country_code, city_code, hotel_code)
           WHEN 0 THEN 'hotel' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all' END AS grain,
       coalesce(hotel_code, city_code, country_code, 'all') AS member_code,
       country_code, city_code, hotel_code, count(*) AS bookings,
       sum(total_price)::DECIMAL(22, 2) AS total_revenue, sum(nights)::BIGINT AS total_nights,
       count(DISTINCT guest_code) AS unique_guests
FROM loaded_bookings
WHERE status_code = 'COMPLETED'
GROUP BY 1, ROLLUP (country_code, city_code, hotel_code)
