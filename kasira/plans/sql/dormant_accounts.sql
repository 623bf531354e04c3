-- Accounts with no transaction in the 180 days up to 2025-12-31.
WITH fact AS (
    SELECT DISTINCT ON (transaction_id)
        transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id,
        CAST(strftime(TRY_CAST(transaction_date AS DATE), '%Y%m%d') AS INTEGER) AS transaction_date_id,
        TRY_CAST(transaction_date AS DATE) AS transaction_date,
        TRY_CAST(transaction_at AS TIMESTAMP) AS transaction_at,
        transaction_type,
        TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
        TRY_CAST(balance_before AS DECIMAL(18,2)) AS balance_before,
        TRY_CAST(balance_after AS DECIMAL(18,2)) AS balance_after,
        status, reference_no
    FROM bank_txns
    WHERE transaction_id IS NOT NULL
),
accounts AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id, branch_id, product_name, currency,
        CASE WHEN product_name LIKE '%Tabungan%' THEN 'TABUNGAN'
             WHEN product_name LIKE '%Deposito%' THEN 'DEPOSITO'
             WHEN product_name LIKE '%Giro%' THEN 'GIRO' ELSE 'NULL' END AS account_type
    FROM bank_accounts WHERE account_id IS NOT NULL
),
last AS (
    SELECT account_id, max(transaction_date) AS last_transaction_date,
           bool_or(transaction_date >= DATE '2025-12-31' - INTERVAL 179 DAY) AS recent
    FROM fact WHERE transaction_date <= DATE '2025-12-31' GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.product_name, l.last_transaction_date,
       CAST(DATE '2025-12-31' - l.last_transaction_date AS INTEGER) AS days_since_last
FROM accounts a LEFT JOIN last l ON l.account_id = a.account_id
WHERE NOT coalesce(l.recent, false)
