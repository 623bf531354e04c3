-- Text values longer than their declared column width.
SELECT 'bank_branches' AS table_name, 'branch_code' AS column_name, branch_code AS bad_value, CAST(length(branch_code) AS INTEGER) AS value_length, count(*) AS rows FROM bank_branches WHERE length(branch_code) > 20 GROUP BY branch_code
UNION ALL
SELECT 'bank_branches' AS table_name, 'branch_name' AS column_name, branch_name AS bad_value, CAST(length(branch_name) AS INTEGER) AS value_length, count(*) AS rows FROM bank_branches WHERE length(branch_name) > 150 GROUP BY branch_name
UNION ALL
SELECT 'bank_branches' AS table_name, 'city' AS column_name, city AS bad_value, CAST(length(city) AS INTEGER) AS value_length, count(*) AS rows FROM bank_branches WHERE length(city) > 100 GROUP BY city
UNION ALL
SELECT 'bank_customers' AS table_name, 'customer_code' AS column_name, customer_code AS bad_value, CAST(length(customer_code) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(customer_code) > 20 GROUP BY customer_code
UNION ALL
SELECT 'bank_customers' AS table_name, 'full_name' AS column_name, full_name AS bad_value, CAST(length(full_name) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(full_name) > 150 GROUP BY full_name
UNION ALL
SELECT 'bank_customers' AS table_name, 'email' AS column_name, email AS bad_value, CAST(length(email) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(email) > 150 GROUP BY email
UNION ALL
SELECT 'bank_customers' AS table_name, 'phone' AS column_name, phone AS bad_value, CAST(length(phone) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(phone) > 20 GROUP BY phone
UNION ALL
SELECT 'bank_customers' AS table_name, 'segment' AS column_name, segment AS bad_value, CAST(length(segment) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(segment) > 20 GROUP BY segment
UNION ALL
SELECT 'bank_customers' AS table_name, 'job_segment' AS column_name, job_segment AS bad_value, CAST(length(job_segment) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(job_segment) > 100 GROUP BY job_segment
UNION ALL
SELECT 'bank_customers' AS table_name, 'city' AS column_name, city AS bad_value, CAST(length(city) AS INTEGER) AS value_length, count(*) AS rows FROM bank_customers WHERE length(city) > 100 GROUP BY city
UNION ALL
SELECT 'bank_accounts' AS table_name, 'account_no' AS column_name, account_no AS bad_value, CAST(length(account_no) AS INTEGER) AS value_length, count(*) AS rows FROM bank_accounts WHERE length(account_no) > 20 GROUP BY account_no
UNION ALL
SELECT 'bank_accounts' AS table_name, 'product_name' AS column_name, product_name AS bad_value, CAST(length(product_name) AS INTEGER) AS value_length, count(*) AS rows FROM bank_accounts WHERE length(product_name) > 100 GROUP BY product_name
UNION ALL
SELECT 'bank_accounts' AS table_name, 'currency' AS column_name, currency AS bad_value, CAST(length(currency) AS INTEGER) AS value_length, count(*) AS rows FROM bank_accounts WHERE length(currency) > 100 GROUP BY currency
UNION ALL
SELECT 'bank_txns' AS table_name, 'transaction_code' AS column_name, transaction_code AS bad_value, CAST(length(transaction_code) AS INTEGER) AS value_length, count(*) AS rows FROM bank_txns WHERE length(transaction_code) > 50 GROUP BY transaction_code
UNION ALL
SELECT 'bank_txns' AS table_name, 'transaction_type' AS column_name, transaction_type AS bad_value, CAST(length(transaction_type) AS INTEGER) AS value_length, count(*) AS rows FROM bank_txns WHERE length(transaction_type) > 50 GROUP BY transaction_type
UNION ALL
SELECT 'bank_txns' AS table_name, 'status' AS column_name, status AS bad_value, CAST(length(status) AS INTEGER) AS value_length, count(*) AS rows FROM bank_txns WHERE length(status) > 20 GROUP BY status
UNION ALL
SELECT 'bank_txns' AS table_name, 'reference_no' AS column_name, reference_no AS bad_value, CAST(length(reference_no) AS INTEGER) AS value_length, count(*) AS rows FROM bank_txns WHERE length(reference_no) > 50 GROUP BY reference_no
UNION ALL
SELECT 'trx_feed' AS table_name, 'TransactionID' AS column_name, TransactionID AS bad_value, CAST(length(TransactionID) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(TransactionID) > 20 GROUP BY TransactionID
UNION ALL
SELECT 'trx_feed' AS table_name, 'AccountID' AS column_name, AccountID AS bad_value, CAST(length(AccountID) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(AccountID) > 20 GROUP BY AccountID
UNION ALL
SELECT 'trx_feed' AS table_name, 'DeviceID' AS column_name, DeviceID AS bad_value, CAST(length(DeviceID) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(DeviceID) > 20 GROUP BY DeviceID
UNION ALL
SELECT 'trx_feed' AS table_name, 'MerchantID' AS column_name, MerchantID AS bad_value, CAST(length(MerchantID) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(MerchantID) > 20 GROUP BY MerchantID
UNION ALL
SELECT 'trx_feed' AS table_name, 'IPAddress' AS column_name, IPAddress AS bad_value, CAST(length(IPAddress) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(IPAddress) > 45 GROUP BY IPAddress
UNION ALL
SELECT 'trx_feed' AS table_name, 'Location' AS column_name, Location AS bad_value, CAST(length(Location) AS INTEGER) AS value_length, count(*) AS rows FROM trx_feed WHERE length(Location) > 100 GROUP BY Location
