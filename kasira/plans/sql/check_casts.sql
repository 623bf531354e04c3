-- Staged text a strict load cannot convert, per extract column.
SELECT 'bank_branches' AS table_name, 'open_date' AS column_name, open_date AS bad_value, count(*) AS rows
FROM bank_branches WHERE open_date IS NOT NULL AND NOT coalesce(regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(open_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY open_date
UNION ALL
SELECT 'bank_customers' AS table_name, 'birth_date' AS column_name, birth_date AS bad_value, count(*) AS rows
FROM bank_customers WHERE birth_date IS NOT NULL AND NOT coalesce(regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(birth_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY birth_date
UNION ALL
SELECT 'bank_customers' AS table_name, 'registration_date' AS column_name, registration_date AS bad_value, count(*) AS rows
FROM bank_customers WHERE registration_date IS NOT NULL AND NOT coalesce(regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(registration_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY registration_date
UNION ALL
SELECT 'bank_accounts' AS table_name, 'open_date' AS column_name, open_date AS bad_value, count(*) AS rows
FROM bank_accounts WHERE open_date IS NOT NULL AND NOT coalesce(regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(open_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY open_date
UNION ALL
SELECT 'bank_accounts' AS table_name, 'close_date' AS column_name, close_date AS bad_value, count(*) AS rows
FROM bank_accounts WHERE close_date IS NOT NULL AND NOT coalesce(regexp_full_match(close_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(close_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY close_date
UNION ALL
SELECT 'bank_calendar' AS table_name, 'full_date' AS column_name, full_date AS bad_value, count(*) AS rows
FROM bank_calendar WHERE full_date IS NOT NULL AND NOT coalesce(regexp_full_match(full_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(full_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY full_date
UNION ALL
SELECT 'bank_txns' AS table_name, 'transaction_date' AS column_name, transaction_date AS bad_value, count(*) AS rows
FROM bank_txns WHERE transaction_date IS NOT NULL AND NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(transaction_date, '%Y-%m-%d') IS NOT NULL, false) GROUP BY transaction_date
UNION ALL
SELECT 'bank_txns' AS table_name, 'transaction_at' AS column_name, transaction_at AS bad_value, count(*) AS rows
FROM bank_txns WHERE transaction_at IS NOT NULL AND NOT coalesce(regexp_full_match(transaction_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_STRPTIME(left(transaction_at, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) GROUP BY transaction_at
UNION ALL
SELECT 'bank_txns' AS table_name, 'amount' AS column_name, amount AS bad_value, count(*) AS rows
FROM bank_txns WHERE amount IS NOT NULL AND NOT coalesce(regexp_full_match(amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND length(regexp_extract(amount, '\.([0-9]*)\s*$', 1)) <= 2 AND length(ltrim(regexp_extract(amount, '^\s*[+-]?([0-9]*)', 1), '0')) <= 16, false) GROUP BY amount
UNION ALL
SELECT 'bank_txns' AS table_name, 'balance_before' AS column_name, balance_before AS bad_value, count(*) AS rows
FROM bank_txns WHERE balance_before IS NOT NULL AND NOT coalesce(regexp_full_match(balance_before, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND length(regexp_extract(balance_before, '\.([0-9]*)\s*$', 1)) <= 2 AND length(ltrim(regexp_extract(balance_before, '^\s*[+-]?([0-9]*)', 1), '0')) <= 16, false) GROUP BY balance_before
UNION ALL
SELECT 'bank_txns' AS table_name, 'balance_after' AS column_name, balance_after AS bad_value, count(*) AS rows
FROM bank_txns WHERE balance_after IS NOT NULL AND NOT coalesce(regexp_full_match(balance_after, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND length(regexp_extract(balance_after, '\.([0-9]*)\s*$', 1)) <= 2 AND length(ltrim(regexp_extract(balance_after, '^\s*[+-]?([0-9]*)', 1), '0')) <= 16, false) GROUP BY balance_after
UNION ALL
SELECT 'fraud_flags' AS table_name, 'flagged_at' AS column_name, flagged_at AS bad_value, count(*) AS rows
FROM fraud_flags WHERE flagged_at IS NOT NULL AND NOT coalesce(regexp_full_match(flagged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') AND TRY_STRPTIME(left(flagged_at, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) GROUP BY flagged_at
UNION ALL
SELECT 'fraud_flags' AS table_name, 'fraud_score' AS column_name, fraud_score AS bad_value, count(*) AS rows
FROM fraud_flags WHERE fraud_score IS NOT NULL AND NOT coalesce(regexp_full_match(fraud_score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') AND abs(round(TRY_CAST(trim(fraud_score) AS DECIMAL(38,18)), 4)) < 10, false) GROUP BY fraud_score
