-- The valid booking records, as rows of the bookings table.
-- uses: valid_records
SELECT v[1] AS booking_code, v[2] AS guest_code, try_cast(v[3] AS BIGINT) AS room_id,
       try_cast(v[4] AS DATE) AS check_in_date, try_cast(v[5] AS DATE) AS check_out_date,
       try_cast(v[6] AS SMALLINT) AS guests_count, try_cast(v[7] AS DECIMAL(12, 2)) AS total_price,
       v[8] AS status_code, try_cast(v[9] AS TIMESTAMP) AS booked_at, v[10] AS notes, record_id
FROM valid_records
WHERE target_table = 'bookings'
