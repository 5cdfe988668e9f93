-- Delivered booking records, split by position.
-- uses: split_records
SELECT record_id, f IS NOT NULL AS well_formed, f[1] AS booking_code, f[2] AS guest_code,
       f[3] AS room_id, f[4] AS check_in_date, f[5] AS check_out_date, f[6] AS guests_count,
       f[7] AS total_price, f[8] AS status_code, f[9] AS booked_at, f[10] AS notes
FROM (SELECT *, if(len(fields) = 10, fields, NULL) AS f FROM split_records)
WHERE target_table = 'bookings'
