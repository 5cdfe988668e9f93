-- Foreign key values without a parent.
-- uses: valid_records, stored_rows, parent_rules
WITH all_rows AS (
    SELECT target_table, v, key_value, true AS is_stored FROM stored_rows
    UNION ALL SELECT target_table, v, key_value, false FROM valid_records
)
SELECT c.target_table AS table_name, column_name, c.v[place] AS missing_value,
       count(*) FILTER (c.is_stored) AS stored_rows, count(*) FILTER (NOT c.is_stored) AS records
FROM all_rows c
JOIN parent_rules USING (target_table)
ANTI JOIN all_rows p ON p.target_table = parent_table AND p.key_value = c.v[place]
WHERE c.v[place] IS NOT NULL
GROUP BY ALL
