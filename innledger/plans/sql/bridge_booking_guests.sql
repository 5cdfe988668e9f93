-- Each booking with the guest version of every run that saw both.
-- uses: versions_by_run
SELECT DISTINCT booking_code, guest_code, eff_start_date AS version_start, is_current,
       true AS is_primary
FROM bookings JOIN versions_by_run USING (guest_code)
WHERE run_no = 2 OR booked_at < '2025-01-01'
