-- Accounts, volume and value per account currency and type.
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
)
SELECT a.currency, a.account_type, count(DISTINCT a.account_id) AS accounts, count(*) AS transaction_volume,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS transaction_value
FROM fact f JOIN accounts a ON f.account_id = a.account_id GROUP BY 1, 2
