-- Each booking's status after its request, which a terminal status refuses.
-- uses: requested_statuses
SELECT booking_code, old_status, if(outcome = 'updated', requested, old_status) AS status_code,
       outcome
FROM (
    SELECT booking_code, status_code AS old_status, requested, CASE
        WHEN requested IS NULL OR requested = status_code THEN 'unchanged'
        WHEN is_terminal THEN 'refused'
        ELSE 'updated' END AS outcome
    FROM bookings
    LEFT JOIN requested_statuses USING (booking_code)
    LEFT JOIN booking_statuses USING (status_code)
)
