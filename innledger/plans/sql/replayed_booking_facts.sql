-- Each booking fact as the first run that saw it and its guest left it, without its key.
-- uses: sound_stays, versions_by_run
SELECT booking_code, run_no AS loaded_in_run, guest_code, loyalty_tier,
       eff_start_date AS version_start, total_price
FROM sound_stays JOIN versions_by_run USING (guest_code)
WHERE first_year >= 2023 AND last_year <= 2027 AND (run_no = 2 OR booked_at < '2025-01-01')
QUALIFY run_no = min(run_no) OVER (PARTITION BY booking_code)
