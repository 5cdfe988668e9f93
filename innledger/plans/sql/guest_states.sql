-- Every state of every guest, with its tier. The first-loaded row has no update_id.
SELECT *, ['Bronze', 'Silver', 'Gold', 'Platinum'][
    1 + len(list_filter([500, 2000, 5000], lambda start: loyalty_points >= start))] AS loyalty_tier
FROM (
    SELECT *, registered_at AS changed_at FROM guests
    UNION BY NAME SELECT * EXCLUDE (received_at) FROM guest_updates
)
