-- Each guest after the whole change feed.
-- uses: guest_states
SELECT * FROM guest_states
QUALIFY row_number() OVER (
    PARTITION BY guest_code ORDER BY update_id IS NULL, changed_at DESC, update_id DESC) = 1
