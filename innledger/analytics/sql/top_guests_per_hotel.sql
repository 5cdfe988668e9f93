-- Each hotel's ten highest spenders.
SELECT hotel_code,
       (row_number() OVER (PARTITION BY hotel_code ORDER BY spend DESC, guest_code))::INTEGER
           AS spend_rank,
       guest_code, concat_ws(' ', first_name, last_name) AS guest_name, stays, spend, last_stay
FROM (
    SELECT hotel_code, guest_code, count(*) AS stays, sum(total_price)::DECIMAL(22, 2) AS spend,
           max(check_in_date) AS last_stay
    FROM bookings JOIN rooms USING (room_id)
    WHERE status_code = 'COMPLETED'
    GROUP BY ALL
)
JOIN guests USING (guest_code)
QUALIFY spend_rank <= 10
