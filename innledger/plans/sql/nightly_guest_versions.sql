-- The guest history of a refresh at the end of every day, without its keys.
-- uses: guest_states
WITH days AS (
    SELECT *, changed_at::DATE AS day FROM guest_states
    QUALIFY row_number() OVER (
        PARTITION BY guest_code, changed_at::DATE
        ORDER BY changed_at DESC, update_id DESC NULLS LAST) = 1
),
openings AS (
    SELECT * FROM days
    QUALIFY loyalty_tier
        IS DISTINCT FROM lag(loyalty_tier) OVER (PARTITION BY guest_code ORDER BY day)
)
SELECT guest_code, first_name, last_name, email, country_code, country_name, loyalty_tier,
       loyalty_points, day AS eff_start_date, lead(day) OVER in_order - 1 AS eff_end_date,
       lead(day) OVER in_order IS NULL AS is_current
FROM openings LEFT JOIN countries USING (country_code)
WINDOW in_order AS (PARTITION BY guest_code ORDER BY day)
