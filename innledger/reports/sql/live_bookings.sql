-- The bookings that were neither cancelled nor missed.
SELECT *, check_out_date - check_in_date AS nights
FROM bookings
WHERE status_code <> 'CANCELLED' AND status_code <> 'NO_SHOW'
