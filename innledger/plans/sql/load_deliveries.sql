-- Each record's outcome. Every step of the recursion judges the tables whose parents are done.
-- uses: judged_records, valid_records, stored_rows, unstored_parents
WITH RECURSIVE candidates AS (
    SELECT r.*, (target_table, alternate) IN (
        SELECT (target_table, alternate) FROM stored_rows WHERE alternate IS NOT NULL) AS is_taken
    FROM valid_records r ANTI JOIN stored_rows USING (target_table, key_value)
    QUALIFY record_id = min(record_id) OVER (PARTITION BY target_table, key_value)
),
progress(done, record_id, target_table, key_value, outcome) AS (
    SELECT 0, NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
    UNION ALL (
        SELECT done + 1, record_id, target_table, key_value, outcome FROM progress WHERE done < 6
        UNION ALL
        SELECT step, record_id, target_table, key_value, CASE
            WHEN is_orphan THEN 'orphan'
            WHEN alternate IS NOT NULL AND (is_taken OR row_number() OVER (
                PARTITION BY target_table, alternate, is_orphan ORDER BY record_id) > 1)
                THEN 'not_unique'
            ELSE 'inserted' END
        FROM (
            SELECT *, record_id IN (
                SELECT u.record_id FROM unstored_parents u ANTI JOIN progress p
                ON p.target_table = parent_table AND p.key_value = parent_key
                    AND p.outcome = 'inserted') AS is_orphan
            FROM candidates
            WHERE step = (SELECT max(done) + 1 FROM progress)
        )
    )
)
SELECT r.record_id, r.target_table, coalesce(fault, outcome, 'skipped') AS outcome
FROM judged_records r
LEFT JOIN (SELECT * FROM progress WHERE done = 6) USING (record_id)
