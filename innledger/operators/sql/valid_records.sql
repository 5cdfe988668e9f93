-- The records without a fault of their own.
-- uses: judged_records
SELECT * FROM judged_records WHERE fault IS NULL
