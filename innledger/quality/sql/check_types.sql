-- Fields that do not convert.
-- uses: record_fields
SELECT record_id, target_table, column_name, raw_value, problem
FROM record_fields
WHERE problem IS NOT NULL
