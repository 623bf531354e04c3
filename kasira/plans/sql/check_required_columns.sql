-- NULL counts of the required columns of every raw extract.
SELECT 'bank_branches' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_branches
UNION ALL
SELECT 'bank_channels' AS table_name, 'channel_id' AS column_name, count(*) FILTER (WHERE channel_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_channels
UNION ALL
SELECT 'bank_calendar' AS table_name, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_calendar
UNION ALL
SELECT 'bank_calendar' AS table_name, 'full_date' AS column_name, count(*) FILTER (WHERE full_date IS NULL) AS null_rows, count(*) AS total_rows FROM bank_calendar
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_customers
UNION ALL
SELECT 'bank_customers' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows, count(*) AS total_rows FROM bank_customers
UNION ALL
SELECT 'bank_accounts' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE account_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_accounts
UNION ALL
SELECT 'bank_txns' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows, count(*) AS total_rows FROM bank_txns
UNION ALL
SELECT 'fraud_flags' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows, count(*) AS total_rows FROM fraud_flags
UNION ALL
SELECT 'churn_records' AS table_name, 'CustomerId' AS column_name, count(*) FILTER (WHERE CustomerId IS NULL) AS null_rows, count(*) AS total_rows FROM churn_records
UNION ALL
SELECT 'trx_feed' AS table_name, 'TransactionID' AS column_name, count(*) FILTER (WHERE TransactionID IS NULL OR TransactionID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None')) AS null_rows, count(*) AS total_rows FROM trx_feed
