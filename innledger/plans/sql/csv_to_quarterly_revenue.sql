-- Quarterly revenue over the stored rows and the inserted records together.
-- uses: loaded_records, stored_rows
WITH t AS (
    SELECT target_table AS name, v FROM stored_rows
    UNION ALL SELECT target_table, v FROM loaded_records
),
stays AS MATERIALIZED (
    SELECT b.v[4]::DATE AS arrival, b.v[5]::DATE AS departure, b.v[9]::TIMESTAMP AS booked_at,
           b.v[7]::DECIMAL(12, 2) AS price, country.v[2] AS country_name,
           category.v[2] AS category_name
    FROM t b
    JOIN t guest ON guest.name = 'guests' AND guest.v[1] = b.v[2]
    JOIN t status ON status.name = 'booking_statuses' AND status.v[1] = b.v[8]
    JOIN t room ON room.name = 'rooms' AND room.v[1] = b.v[3]
    JOIN t kind ON kind.name = 'room_types' AND kind.v[1] = room.v[4]
    JOIN t hotel ON hotel.name = 'hotels' AND hotel.v[1] = room.v[2]
    JOIN t category ON category.name = 'hotel_categories' AND category.v[1] = hotel.v[4]
    JOIN t city ON city.name = 'cities' AND city.v[1] = hotel.v[3]
    JOIN t country ON country.name = 'countries' AND country.v[1] = city.v[3]
    WHERE b.name = 'bookings' AND b.v[8] = 'COMPLETED' AND status.v[3] = 'true'
)
SELECT year(arrival)::SMALLINT AS year, quarter(arrival)::SMALLINT AS quarter, country_name,
       category_name, count(*) AS bookings, sum(price)::DECIMAL(22, 2) AS total_revenue,
       sum(departure - arrival)::BIGINT AS total_nights,
       round((1000 * sum(round((price * 1000)::BIGINT // (departure - arrival) * 0.001, 2)))::BIGINT
             // count(*) * 0.001, 2)::DECIMAL(12, 2) AS avg_nightly_rate
FROM stays
WHERE departure > arrival AND year(arrival) >= 2023 AND year(departure) <= 2027
    AND year(booked_at) BETWEEN 2023 AND 2027
GROUP BY ALL
