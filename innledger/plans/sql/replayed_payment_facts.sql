-- Each payment fact as the first run that saw it, its booking and its guest left it.
-- uses: sound_payments, versions_by_run
SELECT payment_code, booking_code, run_no AS loaded_in_run, guest_code,
       eff_start_date AS version_start, net_amount
FROM sound_payments JOIN versions_by_run USING (guest_code)
WHERE year(payment_date) BETWEEN 2023 AND 2027
    AND (run_no = 2 OR greatest(booked_at, payment_date) < '2025-01-01')
QUALIFY run_no = min(run_no) OVER (PARTITION BY payment_code)
