-- The supplied or default text of each column that has a default.
-- uses: split_records, field_rules
SELECT record_id, target_table, column_name, place > len(fields) AS defaulted,
       if(place > len(fields), default_text, fields[place]) AS field_value
FROM split_records
JOIN (SELECT *, count(*) OVER (PARTITION BY target_table) AS width FROM field_rules)
    USING (target_table)
JOIN (VALUES
    ('check_in_time', '14:00:00'), ('check_out_time', '12:00:00'), ('is_active', 'true'),
    ('is_terminal', 'false'), ('is_refund', 'false'), ('loyalty_points', '0'),
    ('guests_count', '1'), ('registered_at', '2025-08-01 00:00:00'),
    ('booked_at', '2025-08-01 00:00:00'), ('payment_date', '2025-08-01 00:00:00')
) declared(column_name, default_text) USING (column_name)
WHERE len(fields) <= width
