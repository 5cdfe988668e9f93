-- Records paired with every other holder of their alternate key.
-- uses: valid_records, stored_rows
SELECT record_id, target_table, count(DISTINCT other_key) AS other_keys,
       bool_or(is_stored) AS clashes_with_stored
FROM valid_records
JOIN (
    SELECT target_table, alternate, key_value AS other_key, true AS is_stored FROM stored_rows
    UNION SELECT target_table, alternate, key_value, false FROM valid_records
) USING (target_table, alternate)
WHERE other_key <> key_value
GROUP BY ALL
