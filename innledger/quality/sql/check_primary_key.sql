-- Keys that occur more than once.
-- uses: judged_records, stored_rows
SELECT target_table, key_value, s.v IS NOT NULL AS is_stored, count(*) AS records,
       count(DISTINCT raw_text) AS distinct_texts, min(record_id) AS first_record_id
FROM judged_records
LEFT JOIN stored_rows s USING (target_table, key_value)
WHERE key_value IS NOT NULL
GROUP BY 1, 2, 3
HAVING is_stored OR records > 1
