-- The guest history after the opening run, without its keys.
-- uses: guest_states
SELECT guest_code, first_name, last_name, email, country_code, country_name, loyalty_tier,
       loyalty_points, DATE '2025-01-01' AS eff_start_date, NULL::DATE AS eff_end_date,
       true AS is_current
FROM guest_states LEFT JOIN countries USING (country_code)
WHERE update_id IS NULL
