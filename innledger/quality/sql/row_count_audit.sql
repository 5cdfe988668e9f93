-- The rows in each table and feed.
-- uses: stored_rows, table_rules
SELECT target_table AS table_name, count(key_value) AS row_count
FROM table_rules LEFT JOIN stored_rows USING (target_table)
GROUP BY ALL
UNION ALL SELECT 'guest_updates', count(*) FROM guest_updates
UNION ALL SELECT 'csv_records', count(*) FROM csv_records
