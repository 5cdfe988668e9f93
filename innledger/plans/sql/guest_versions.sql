-- The guest history after the closing run, without its keys.
-- uses: first_guest_versions, latest_guests
SELECT * REPLACE (
    lead(eff_start_date) OVER in_order - 1 AS eff_end_date,
    lead(eff_start_date) OVER in_order IS NULL AS is_current)
FROM (
    SELECT * FROM first_guest_versions
    UNION ALL
    SELECT guest_code, first_name, last_name, email, country_code, country_name, loyalty_tier,
           loyalty_points, DATE '2025-07-01', NULL, true
    FROM latest_guests
    ANTI JOIN first_guest_versions USING (guest_code, loyalty_tier)
    LEFT JOIN countries USING (country_code)
)
WINDOW in_order AS (PARTITION BY guest_code ORDER BY eff_start_date)
