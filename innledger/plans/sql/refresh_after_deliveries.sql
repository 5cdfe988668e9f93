-- The audit counts over the stored rows, and over those and the inserted records together.
-- uses: loaded_records, stored_rows, warehouse_build
WITH t AS (
    SELECT target_table AS name, v FROM stored_rows
    UNION ALL SELECT target_table, v FROM loaded_records
),
located_cities AS (
    SELECT v[1] FROM t WHERE name = 'cities'
        AND v[3] IN (SELECT v[1] FROM t WHERE name = 'countries')
),
located_hotels AS (
    SELECT v[1] FROM t WHERE name = 'hotels' AND v[3] IN (FROM located_cities)
        AND v[4] IN (SELECT v[1] FROM t WHERE name = 'hotel_categories')
),
linked AS (
    SELECT v FROM t WHERE name = 'bookings' AND v[2] IN (SELECT v[1] FROM t WHERE name = 'guests')
),
housed AS MATERIALIZED (
    SELECT b.v[1] AS code, b.v[4]::DATE AS arrival, b.v[5]::DATE AS departure, b.v[8] AS status,
           b.v[9]::TIMESTAMP AS booked_at, room.v[4] AS kind
    FROM linked b JOIN t room ON room.name = 'rooms' AND room.v[1] = b.v[3]
    WHERE room.v[2] IN (FROM located_hotels)
),
paid AS MATERIALIZED (SELECT v FROM t WHERE name = 'payments'),
afterwards AS (
    SELECT 'dim_date' AS table_name, DATE '2028-01-01' - DATE '2023-01-01' AS row_count
    UNION ALL SELECT 'dim_location', count(*) FROM located_cities
    UNION ALL SELECT 'dim_hotel', count(*) FROM located_hotels
    UNION ALL SELECT 'dim_room_type', count(*) FROM t WHERE name = 'room_types'
    UNION ALL SELECT unnest(['dim_guest', 'dim_guest_current']), count(*) FROM t
        WHERE name = 'guests'
    UNION ALL SELECT 'dim_payment_method', count(DISTINCT v[4]) FROM paid
    UNION ALL SELECT 'dim_booking_status', count(*) FROM t WHERE name = 'booking_statuses'
    UNION ALL SELECT 'bridge_booking_guests', count(*) FROM linked
    UNION ALL SELECT 'fact_bookings', count(*) FROM housed
        WHERE status IN (SELECT v[1] FROM t WHERE name = 'booking_statuses')
            AND kind IN (SELECT v[1] FROM t WHERE name = 'room_types')
            AND departure > arrival AND year(arrival) >= 2023 AND year(departure) <= 2027
            AND year(booked_at) BETWEEN 2023 AND 2027
    UNION ALL SELECT 'fact_payments', count(*) FROM paid
        WHERE v[2] IN (SELECT code FROM housed)
            AND year(try_cast(v[5] AS TIMESTAMP)) BETWEEN 2023 AND 2027
)
SELECT table_name, built.row_count AS rows_before,
       afterwards.row_count - built.row_count AS rows_added, afterwards.row_count
FROM warehouse_build built JOIN afterwards USING (table_name)
