-- Each version joined to the one that follows it.
-- uses: nightly_guest_versions
SELECT date_trunc('month', b.eff_start_date)::DATE AS month_start, a.loyalty_tier AS from_tier,
       b.loyalty_tier AS to_tier, count(*) AS moves, count(DISTINCT a.guest_code) AS unique_guests,
       round(100 * sum(b.eff_start_date - a.eff_start_date)::BIGINT // count(*) * 0.01, 1)
           ::DECIMAL(10, 1) AS avg_days_in_tier
FROM nightly_guest_versions a
JOIN nightly_guest_versions b ON b.guest_code = a.guest_code
    AND b.eff_start_date = a.eff_end_date + 1
GROUP BY ALL
