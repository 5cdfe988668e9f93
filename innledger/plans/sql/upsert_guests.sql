-- The guests after the change feed, and how each differs from the stored row.
-- uses: latest_guests
WITH latest AS (SELECT * EXCLUDE (changed_at, update_id, loyalty_tier) FROM latest_guests)
SELECT *, 'unchanged' AS change_kind FROM (FROM latest INTERSECT FROM guests)
UNION ALL
SELECT *, if(guest_code IN (SELECT guest_code FROM guests), 'updated', 'inserted')
FROM (FROM latest EXCEPT FROM guests)
