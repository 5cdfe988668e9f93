-- The data records with their fields, which are null unless they add up to the whole record.
SELECT record_id, file_name, target_table, raw_text,
       CASE WHEN array_to_string(tokens, ',') = raw_text THEN list_transform(tokens, lambda t: CASE
           WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"')
           WHEN t <> '' THEN t END) END AS fields
FROM (
    SELECT *, regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS tokens
    FROM csv_records
    WHERE line_no > 1
)
