-- Keys whose repeated raw rows differ in some column (NULL equal to NULL), per extract.
SELECT 'bank_branches' AS table_name, CAST(branch_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT branch_id, bank_branches AS r FROM bank_branches) s WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'bank_channels' AS table_name, CAST(channel_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT channel_id, bank_channels AS r FROM bank_channels) s WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'bank_calendar' AS table_name, CAST(date_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT date_id, bank_calendar AS r FROM bank_calendar) s WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'bank_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT customer_id, bank_customers AS r FROM bank_customers) s WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'bank_accounts' AS table_name, CAST(account_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT account_id, bank_accounts AS r FROM bank_accounts) s WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'bank_txns' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT transaction_id, bank_txns AS r FROM bank_txns) s WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'fraud_flags' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT transaction_id, fraud_flags AS r FROM fraud_flags) s WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'churn_records' AS table_name, CAST(CustomerId AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT CustomerId, churn_records AS r FROM churn_records) s WHERE CustomerId IS NOT NULL GROUP BY CustomerId HAVING count(DISTINCT r) > 1
UNION ALL
SELECT 'trx_feed' AS table_name, TransactionID AS key_value, count(*) AS row_count, count(DISTINCT r) AS versions
FROM (SELECT TransactionID, f AS r FROM (SELECT CASE WHEN TransactionID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionID END AS TransactionID, CASE WHEN AccountID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE AccountID END AS AccountID, CASE WHEN TransactionAmount IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionAmount END AS TransactionAmount, CASE WHEN TransactionDate IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionDate END AS TransactionDate, CASE WHEN TransactionType IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionType END AS TransactionType, CASE WHEN Location IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE Location END AS Location, CASE WHEN DeviceID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE DeviceID END AS DeviceID, CASE WHEN IPAddress IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE IPAddress END AS IPAddress, CASE WHEN MerchantID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE MerchantID END AS MerchantID, CASE WHEN Channel IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE Channel END AS Channel, CASE WHEN CustomerAge IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE CustomerAge END AS CustomerAge, CASE WHEN CustomerOccupation IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE CustomerOccupation END AS CustomerOccupation, CASE WHEN TransactionDuration IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionDuration END AS TransactionDuration, CASE WHEN LoginAttempts IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE LoginAttempts END AS LoginAttempts, CASE WHEN AccountBalance IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE AccountBalance END AS AccountBalance, CASE WHEN PreviousTransactionDate IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE PreviousTransactionDate END AS PreviousTransactionDate FROM trx_feed) f) s WHERE TransactionID IS NOT NULL GROUP BY TransactionID HAVING count(DISTINCT r) > 1
