-- The payments that a single run loads.
-- uses: sound_payments
SELECT * FROM sound_payments SEMI JOIN guests USING (guest_code)
WHERE year(payment_date) BETWEEN 2023 AND 2027
