-- The version of each guest that is current after each of the two runs.
-- uses: guest_versions
SELECT 1 AS run_no, * FROM guest_versions WHERE eff_start_date = '2025-01-01'
UNION ALL
SELECT 2, * FROM guest_versions WHERE is_current
