-- Checks that records break.
-- uses: judged_records
SELECT record_id, target_table, unnest(broken) AS rule_name, row_key FROM judged_records
