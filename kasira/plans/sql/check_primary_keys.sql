-- Raw-extract keys that are NULL or repeated.
SELECT 'bank_branches' AS table_name, CAST(branch_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_branches GROUP BY branch_id HAVING count(*) > 1 OR branch_id IS NULL
UNION ALL
SELECT 'bank_channels' AS table_name, CAST(channel_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_channels GROUP BY channel_id HAVING count(*) > 1 OR channel_id IS NULL
UNION ALL
SELECT 'bank_calendar' AS table_name, CAST(date_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_calendar GROUP BY date_id HAVING count(*) > 1 OR date_id IS NULL
UNION ALL
SELECT 'bank_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'bank_accounts' AS table_name, CAST(account_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_accounts GROUP BY account_id HAVING count(*) > 1 OR account_id IS NULL
UNION ALL
SELECT 'bank_txns' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count FROM bank_txns GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'fraud_flags' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fraud_flags GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
UNION ALL
SELECT 'churn_records' AS table_name, CAST(CustomerId AS VARCHAR) AS key_value, count(*) AS row_count FROM churn_records GROUP BY CustomerId HAVING count(*) > 1 OR CustomerId IS NULL
UNION ALL
SELECT 'trx_feed' AS table_name, k AS key_value, count(*) AS row_count FROM (SELECT CASE WHEN TransactionID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionID END AS k FROM trx_feed) s GROUP BY k HAVING count(*) > 1 OR k IS NULL
