-- From the value of all bookings down to that of completed stays, per check-in month.
WITH sums AS (
    SELECT date_trunc('month', check_in_date)::DATE AS stay_month, sum(total_price) AS booked,
           sum(if(status_code = 'CANCELLED', total_price, 0)) AS cancelled,
           sum(if(status_code = 'NO_SHOW', total_price, 0)) AS no_show,
           booked - cancelled - no_show AS live,
           live - sum(if(status_code = 'COMPLETED', total_price, 0)) AS still_open,
           live - still_open AS completed
    FROM bookings
    GROUP BY stay_month
)
SELECT stay_month, COLUMNS(* EXCLUDE stay_month)::DECIMAL(22, 2) FROM sums
