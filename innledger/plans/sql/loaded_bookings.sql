-- The bookings that a single run loads.
-- uses: sound_stays
SELECT * FROM sound_stays SEMI JOIN guests USING (guest_code)
WHERE first_year >= 2023 AND last_year <= 2027
