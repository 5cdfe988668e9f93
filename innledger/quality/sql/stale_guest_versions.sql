-- Current versions that differ from their guest.
-- uses: guest_versions, latest_guests
SELECT guest_code, loyalty_tier, v.loyalty_points AS warehouse_points,
       g.loyalty_points AS source_points,
       concat_ws(',',
           if(v.first_name <> g.first_name, 'first_name', NULL),
           if(v.last_name <> g.last_name, 'last_name', NULL),
           if(v.email <> g.email, 'email', NULL),
           if(v.country_code IS DISTINCT FROM g.country_code, 'country_code', NULL),
           if(v.loyalty_points <> g.loyalty_points, 'loyalty_points', NULL)) AS stale_columns
FROM guest_versions v
JOIN latest_guests g USING (guest_code, loyalty_tier)
WHERE is_current AND stale_columns <> ''
