-- Every day of the years 2023 to 2027, and of any others out to the farthest date in use.
WITH years(y) AS (
    SELECT unnest([2023, 2027])
    UNION SELECT unnest([year(booked_at), year(check_in_date), year(check_out_date)]) FROM bookings
    UNION SELECT year(payment_date) FROM payments
),
days(d) AS (
    SELECT unnest(range(make_date(min(y), 1, 1), make_date(max(y) + 1, 1, 1), INTERVAL 1 DAY))::DATE
    FROM years
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
       strftime(d, '%u')::SMALLINT AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
       day(d)::SMALLINT AS day_of_month, dayofyear(d)::SMALLINT AS day_of_year,
       weekofyear(d)::SMALLINT AS week_of_year, month(d)::SMALLINT AS month_num,
       rpad(monthname(d), 9, ' ') AS month_name, quarter(d)::SMALLINT AS quarter,
       year(d)::SMALLINT AS year, dayname(d) LIKE 'S%' AS is_weekend, false AS is_holiday
FROM days
