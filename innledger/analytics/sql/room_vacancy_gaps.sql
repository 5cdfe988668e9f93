-- Runs of free nights: consecutive nights are equally far from their rank.
-- uses: room_nights
SELECT room_id, hotel_code, min(stay_date) AS free_from, max(stay_date) + 1 AS free_until,
       count(*)::INTEGER AS free_nights
FROM (
    SELECT *,
        stay_date - (row_number() OVER (PARTITION BY room_id ORDER BY stay_date))::INTEGER AS run
    FROM room_nights
    WHERE is_free
)
GROUP BY room_id, hotel_code, run
