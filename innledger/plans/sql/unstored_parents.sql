-- The parents that valid records need and the stored tables lack.
-- uses: valid_records, parent_rules, stored_rows
SELECT record_id, parent_table, r.v[place] AS parent_key
FROM valid_records r
JOIN parent_rules USING (target_table)
ANTI JOIN stored_rows s ON s.target_table = parent_table AND s.key_value = r.v[place]
WHERE r.v[place] IS NOT NULL
