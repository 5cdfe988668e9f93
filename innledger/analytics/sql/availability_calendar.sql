-- Free rooms per hotel, room type and night.
-- uses: room_nights
SELECT hotel_code, room_type_code, stay_date, count(*) AS active_rooms,
       count(*) FILTER (NOT is_free) AS blocked_rooms, count(*) FILTER (is_free) AS free_rooms,
       min(price_per_night) FILTER (is_free) AS lowest_free_price
FROM room_nights
GROUP BY ALL
