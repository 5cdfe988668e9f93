-- Required fields that are null.
-- uses: record_fields
SELECT record_id, target_table, column_name, row_key
FROM record_fields
WHERE required AND raw_value IS NULL
