-- The payment facts of a single run, with codes in place of keys.
-- uses: loaded_payments
SELECT payment_code, booking_code, hotel_code, guest_code,
       strftime(payment_date, '%Y%m%d')::INTEGER AS payment_date_key,
       payment_method AS method_code, amount, is_refund, net_amount
FROM loaded_payments
