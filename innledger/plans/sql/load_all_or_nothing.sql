-- Each file's verdict. Every step of the recursion judges the tables whose parents are done.
-- uses: judged_records, valid_records, stored_rows, unstored_parents
WITH RECURSIVE flagged AS (
    SELECT *,
        fault IS NULL AND NOT EXISTS (FROM stored_rows s
            WHERE s.target_table = r.target_table AND s.key_value = r.key_value) AS is_new,
        EXISTS (FROM stored_rows s
            WHERE s.target_table = r.target_table AND s.alternate = r.alternate)
        OR EXISTS (FROM valid_records e
            WHERE e.target_table = r.target_table AND e.alternate = r.alternate
                AND e.record_id < r.record_id AND e.key_value <> r.key_value) AS clashes
    FROM judged_records r
),
progress(done, file_name, target_table, key_value, offends, is_inserted) AS (
    SELECT 0, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, false, false
    UNION ALL (
        SELECT * REPLACE (done + 1 AS done) FROM progress WHERE done < 6
        UNION ALL
        SELECT coalesce(step, 1), file_name, target_table, key_value, offends,
               is_new AND accepted AND record_id = min(record_id) OVER (
                   PARTITION BY target_table, key_value, accepted)
        FROM (
            SELECT *, NOT bool_or(offends) OVER (PARTITION BY file_name, target_table) AS accepted
            FROM (
                SELECT *, fault IS NOT NULL OR is_new AND (clashes OR record_id IN (
                    SELECT u.record_id FROM unstored_parents u ANTI JOIN progress p
                    ON p.target_table = parent_table AND p.key_value = parent_key
                        AND p.is_inserted)) AS offends
                FROM flagged
                WHERE coalesce(step, 1) = (SELECT max(done) + 1 FROM progress)
            )
        )
    )
)
SELECT file_name, target_table, count(*) AS records, count(*) FILTER (offends) AS offending,
       NOT bool_or(offends) AS accepted, count(*) FILTER (is_inserted) AS inserted
FROM progress
WHERE done = 6 AND file_name IS NOT NULL
GROUP BY ALL
