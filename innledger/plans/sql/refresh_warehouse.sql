-- The growing tables' sizes after each run, from the run in which each row first appears.
-- uses: guest_versions, versions_by_run, replayed_booking_facts, replayed_payment_facts
WITH arrivals(table_name, first_run) AS (
    SELECT 'dim_guest', if(eff_start_date = '2025-01-01', 1, 2) FROM guest_versions
    UNION ALL SELECT 'dim_guest_current', min(run_no) FROM versions_by_run GROUP BY guest_code
    UNION ALL SELECT 'fact_bookings', loaded_in_run FROM replayed_booking_facts
    UNION ALL SELECT 'fact_payments', loaded_in_run FROM replayed_payment_facts
    UNION ALL
    SELECT 'bridge_booking_guests', min(run_no)
    FROM bookings JOIN versions_by_run USING (guest_code)
    WHERE run_no = 2 OR booked_at < '2025-01-01'
    GROUP BY booking_code, eff_start_date
),
wanted AS (
    SELECT run_no, unnest(['dim_guest', 'dim_guest_current', 'bridge_booking_guests',
                           'fact_bookings', 'fact_payments']) AS table_name
    FROM (VALUES (1), (2), (3)) runs(run_no)
)
SELECT run_no, table_name, count(*) FILTER (first_run <= run_no) AS row_count
FROM wanted LEFT JOIN arrivals USING (table_name)
GROUP BY ALL
