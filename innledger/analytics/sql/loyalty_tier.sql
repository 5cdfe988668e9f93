-- The guests as first loaded, per country and tier.
-- uses: guest_states
SELECT country_code, loyalty_tier, count(*) AS guests, sum(loyalty_points)::BIGINT AS points
FROM guest_states
WHERE update_id IS NULL
GROUP BY ALL
