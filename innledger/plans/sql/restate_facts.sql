-- The facts of the stored tables beside those of the corrected tables.
-- uses: delivered_bookings, valid_records, sound_hotels
WITH new_bookings AS MATERIALIZED (
    SELECT * EXCLUDE (record_id) FROM delivered_bookings
    SEMI JOIN guests USING (guest_code) SEMI JOIN rooms USING (room_id)
    SEMI JOIN booking_statuses USING (status_code)
    SEMI JOIN (
        FROM bookings ANTI JOIN (FROM booking_statuses WHERE is_terminal) USING (status_code)
    ) USING (booking_code)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY booking_code)
), new_payments AS MATERIALIZED (
    SELECT v[1] AS payment_code, v[2] AS booking_code, try_cast(v[3] AS DECIMAL(12, 2)) AS amount,
           v[4], try_cast(v[5] AS TIMESTAMP), try_cast(v[6] AS BOOLEAN), v[7]
    FROM valid_records
    WHERE target_table = 'payments' AND v[1] IN (SELECT payment_code FROM payments)
        AND v[2] IN (SELECT booking_code FROM bookings)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY v[1])
), housed AS (
    FROM (
        SELECT false AS is_new, * FROM bookings
        UNION ALL SELECT true, * FROM new_bookings
        UNION ALL SELECT true, * FROM bookings ANTI JOIN new_bookings USING (booking_code)
    ) SEMI JOIN guests USING (guest_code) JOIN rooms USING (room_id)
    SEMI JOIN sound_hotels USING (hotel_code)
), facts AS (
    SELECT is_new, 'fact_bookings' AS table_name, booking_code AS row_code, hotel_code, guest_code,
           status_code, check_in_date AS day, total_price AS amount
    FROM housed SEMI JOIN booking_statuses USING (status_code)
    SEMI JOIN room_types USING (room_type_code)
    WHERE check_out_date > check_in_date AND least(year(booked_at), year(check_in_date)) >= 2023
        AND greatest(year(booked_at), year(check_out_date)) <= 2027
    UNION ALL
    SELECT is_new, 'fact_payments', payment_code, hotel_code, guest_code, NULL, payment_date::DATE,
           if(is_refund, -amount, amount)
    FROM (
        SELECT false AS is_new, * FROM payments
        UNION ALL SELECT true, * FROM new_payments
        UNION ALL SELECT true, * FROM payments ANTI JOIN new_payments USING (payment_code)
    ) JOIN housed USING (is_new, booking_code)
    WHERE year(payment_date) BETWEEN 2023 AND 2027
)
SELECT table_name, row_code, a.hotel_code AS old_hotel_code, b.hotel_code AS new_hotel_code,
       a.guest_code AS old_guest_code, b.guest_code AS new_guest_code,
       a.status_code AS old_status_code, b.status_code AS new_status_code,
       strftime(a.day, '%Y%m%d')::INTEGER AS old_date_key,
       strftime(b.day, '%Y%m%d')::INTEGER AS new_date_key,
       a.amount AS old_amount, b.amount AS new_amount
FROM (FROM facts WHERE NOT is_new) a
FULL JOIN (FROM facts WHERE is_new) b USING (table_name, row_code)
