-- Offenders and row counts of a strict load, before and after the calendar is extended.
-- uses: sound_stays, sound_payments
WITH batches AS (
    SELECT 'fact_bookings' AS table_name, count(*) AS size,
           count(*) FILTER (first_year < 2023 OR last_year > 2027) AS offenders,
           min(first_year) AS first_year, max(last_year) AS last_year
    FROM sound_stays SEMI JOIN guests USING (guest_code)
    WHERE nights <= 32767
    UNION ALL
    SELECT 'fact_payments', count(*),
           count(*) FILTER (year(payment_date) NOT BETWEEN 2023 AND 2027),
           min(year(payment_date)), max(year(payment_date))
    FROM sound_payments SEMI JOIN guests USING (guest_code)
)
SELECT 1 AS run_no, table_name, offenders AS offending_rows, if(offenders = 0, size, 0) AS row_count
FROM batches
UNION ALL SELECT 2, table_name, 0, size FROM batches
UNION ALL SELECT 1, 'dim_date', 0, DATE '2028-01-01' - DATE '2023-01-01'
UNION ALL
SELECT 2, 'dim_date', 0, make_date(greatest(max(last_year), 2027) + 1, 1, 1)
    - make_date(least(min(first_year), 2023), 1, 1)
FROM batches
