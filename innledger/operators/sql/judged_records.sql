-- Each data record with its converted values, keys, broken checks and first fault.
-- uses: split_records, record_fields, table_rules
SELECT record_id, file_name, target_table, raw_text, step, v, row_key,
    v[1] AS key_value,
    list_select(v, alternate_places) AS alternate,
    list_filter(CASE target_table
        WHEN 'hotel_categories' THEN [if(v[3]::INTEGER NOT BETWEEN 1 AND 5, 'stars', NULL)]
        WHEN 'room_types' THEN [if(v[3]::INTEGER <= 0, 'max_guests', NULL)]
        WHEN 'rooms' THEN [if(v[6]::DOUBLE <= 0, 'price_per_night', NULL)]
        WHEN 'guests' THEN [if(v[8]::INTEGER < 0, 'loyalty_points', NULL)]
        WHEN 'bookings' THEN [
            if(v[6]::INTEGER <= 0, 'guests_count', NULL),
            if(v[7]::DOUBLE < 0, 'total_price', NULL),
            if(v[5] <= v[4], 'date_order', NULL)]
        WHEN 'payments' THEN [
            if(v[3]::DOUBLE <= 0, 'amount', NULL),
            if(v[4] NOT IN ('credit_card', 'debit_card', 'cash', 'bank_transfer', 'online_wallet'),
               'payment_method', NULL)]
    END, lambda name: name IS NOT NULL) AS broken,
    CASE WHEN v IS NULL THEN 'malformed'
         WHEN has_problem THEN 'bad_type'
         WHEN lacks_value THEN 'missing_value'
         WHEN len(broken) > 0 THEN 'failed_check' END AS fault
FROM split_records
LEFT JOIN table_rules USING (target_table)
LEFT JOIN (
    SELECT record_id, list(value ORDER BY place) AS v, any_value(row_key) AS row_key,
           count(problem) > 0 AS has_problem,
           bool_or(required AND raw_value IS NULL) AS lacks_value
    FROM record_fields
    GROUP BY record_id
) USING (record_id)
