-- Well-formed payment records in their table's types.
-- uses: judged_records, record_fields
SELECT record_id, v[1] AS payment_code, v[2] AS booking_code, v[3]::DECIMAL(12, 2) AS amount,
       v[4] AS payment_method, v[5]::TIMESTAMP AS payment_date, v[6]::BOOLEAN AS is_refund,
       v[7] AS notes, failed_fields
FROM judged_records
JOIN (SELECT record_id, count(problem)::INTEGER AS failed_fields FROM record_fields GROUP BY ALL)
    USING (record_id)
WHERE target_table = 'payments'
