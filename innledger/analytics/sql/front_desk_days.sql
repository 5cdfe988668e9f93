-- Each day with a move, joined to the hotel's stays that touch it.
-- uses: live_bookings
WITH stays AS (FROM live_bookings JOIN rooms USING (room_id) WHERE nights > 0)
SELECT hotel_code, day, count(*) FILTER (day = check_in_date) AS arrivals,
       count(*) FILTER (day = check_out_date) AS departures,
       count(*) FILTER (day < check_out_date) AS stays_in_house,
       sum(if(day < check_out_date, guests_count, 0))::BIGINT AS guests_in_house
FROM (SELECT DISTINCT hotel_code, unnest([check_in_date, check_out_date]) AS day FROM stays)
JOIN stays USING (hotel_code)
WHERE day BETWEEN check_in_date AND check_out_date
GROUP BY ALL
