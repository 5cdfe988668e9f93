-- The ten highest spenders on completed stays.
WITH spending AS (
    SELECT guest_code, count(*) AS stays, sum(total_price) AS spend, max(check_in_date) AS last_stay
    FROM bookings
    WHERE status_code = 'COMPLETED'
    GROUP BY ALL
)
SELECT guest_code, concat_ws(' ', first_name, last_name) AS guest_name, email, country_name,
       loyalty_points, coalesce(stays, 0) AS total_bookings,
       spend::DECIMAL(22, 2) AS lifetime_spend,
       round((spend * 10000000)::BIGINT // stays * 0.0000001, 6)::DECIMAL(18, 6)
           AS avg_booking_value,
       last_stay
FROM guests LEFT JOIN spending USING (guest_code) LEFT JOIN countries USING (country_code)
ORDER BY spend DESC NULLS LAST, guest_code
LIMIT 10
