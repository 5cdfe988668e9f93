-- Each field of each well-formed record, with its converted value as text and its problem.
-- uses: split_records, field_rules
SELECT *, CASE
    WHEN raw_value IS NULL OR value IS NOT NULL THEN NULL
    WHEN try_cast(kind AS INTEGER) IS NOT NULL THEN 'too_long'
    WHEN is_number THEN 'out_of_range'
    ELSE 'unreadable' END AS problem
FROM (
    SELECT record_id, target_table, place, column_name, kind, required,
        fields[1] AS row_key,
        fields[place] AS raw_value,
        trim(raw_value, ' ') AS bare,
        CASE WHEN kind LIKE '%int' THEN regexp_full_match(bare, '[-+]?\d+')
             WHEN kind IN ('price', 'money') THEN regexp_full_match(bare, '[-+]?\d+(\.\d+)?')
        END AS is_number,
        round(try_cast(regexp_extract(bare, '^[-+]?\d+(\.\d{1,3})?') AS DECIMAL(38, 3)), 2)
            AS number,
        regexp_matches(bare, '^\d{4}-\d\d-\d\d') AND bare NOT LIKE '0000%'
            AND try_cast(bare[:10] AS DATE) IS NOT NULL AS has_day,
        CASE
            WHEN kind = 'text' OR length(raw_value) <= try_cast(kind AS INTEGER) THEN raw_value
            WHEN kind = 'smallint' AND is_number THEN try_cast(number AS SMALLINT)::VARCHAR
            WHEN kind = 'int' AND is_number THEN try_cast(number AS INTEGER)::VARCHAR
            WHEN kind = 'bigint' AND is_number THEN try_cast(number AS BIGINT)::VARCHAR
            WHEN kind = 'price' AND is_number AND abs(number) < 100000000 THEN number::VARCHAR
            WHEN kind = 'money' AND is_number AND abs(number) < 10000000000 THEN number::VARCHAR
            WHEN kind = 'boolean' AND lower(bare) IN ('true', 't', 'yes', 'y', '1') THEN 'true'
            WHEN kind = 'boolean' AND lower(bare) IN ('false', 'f', 'no', 'n', '0') THEN 'false'
            WHEN kind = 'date' AND has_day AND length(bare) = 10 THEN bare
            WHEN kind = 'timestamp' AND has_day
                AND regexp_full_match(bare[11:], ' ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                THEN try_cast(bare AS TIMESTAMP)::VARCHAR
            WHEN kind = 'time' AND regexp_full_match(bare, '([01]\d|2[0-3])(:[0-5]\d){1,2}')
                THEN (bare || ':00')[:8]
        END AS value
    FROM split_records
    JOIN field_rules USING (target_table)
    QUALIFY len(fields) = count(*) OVER (PARTITION BY record_id)
)
