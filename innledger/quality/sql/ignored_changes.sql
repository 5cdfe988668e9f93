-- Valid records that differ from the stored row of their key.
-- uses: valid_records, stored_rows, field_rules
SELECT record_id, target_table, key_value,
       string_agg(column_name, ',' ORDER BY place) AS changed_columns
FROM valid_records r
JOIN stored_rows s USING (target_table, key_value)
JOIN field_rules USING (target_table)
WHERE r.v[place] IS DISTINCT FROM s.v[place]
GROUP BY ALL
