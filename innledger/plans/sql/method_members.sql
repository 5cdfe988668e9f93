-- The payment method dimension without its keys.
SELECT DISTINCT payment_method AS method_code, array_to_string(
    list_transform(regexp_split_to_array(payment_method, '[_ ]'),
                   lambda word: upper(word[:1]) || lower(word[2:])), ' ') AS method_name
FROM payments
