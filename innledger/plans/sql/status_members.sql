-- The status dimension without its keys.
SELECT * FROM booking_statuses
