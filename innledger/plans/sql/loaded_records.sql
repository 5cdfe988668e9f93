-- The records that a delivery load inserts.
-- uses: load_deliveries, valid_records
SELECT * FROM valid_records JOIN load_deliveries USING (record_id, target_table)
WHERE outcome = 'inserted'
