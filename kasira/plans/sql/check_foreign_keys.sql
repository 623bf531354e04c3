-- Orphan foreign keys among the built star tables (NULL child keys pass).
WITH fact AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, account_id, customer_id, branch_id, channel_id,
        CAST(strftime(TRY_CAST(transaction_date AS DATE), '%Y%m%d') AS INTEGER) AS transaction_date_id
    FROM bank_txns WHERE transaction_id IS NOT NULL
), accounts AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id, branch_id FROM bank_accounts WHERE account_id IS NOT NULL
), customers AS (
    SELECT DISTINCT customer_id FROM bank_customers WHERE customer_id IS NOT NULL
), branches AS (
    SELECT DISTINCT branch_id FROM bank_branches WHERE branch_id IS NOT NULL
), channels AS (
    SELECT DISTINCT channel_id FROM bank_channels WHERE channel_id IS NOT NULL
), dates AS (
    SELECT DISTINCT CAST(strftime(TRY_CAST(full_date AS DATE), '%Y%m%d') AS INTEGER) AS date_id
    FROM bank_calendar WHERE TRY_CAST(full_date AS DATE) IS NOT NULL
), child AS (
    SELECT 'dim_accounts.customer_id' AS relation, CAST(customer_id AS BIGINT) AS key_value FROM accounts
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT 'dim_accounts.branch_id', CAST(branch_id AS BIGINT) FROM accounts
        WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
    UNION ALL
    SELECT 'fact_transactions.transaction_date_id', CAST(transaction_date_id AS BIGINT) FROM fact
        WHERE transaction_date_id IS NOT NULL AND transaction_date_id NOT IN (SELECT date_id FROM dates)
    UNION ALL
    SELECT 'fact_transactions.account_id', CAST(account_id AS BIGINT) FROM fact
        WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT 'fact_transactions.branch_id', CAST(branch_id AS BIGINT) FROM fact
        WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
    UNION ALL
    SELECT 'fact_transactions.customer_id', CAST(customer_id AS BIGINT) FROM fact
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT 'fact_transactions.channel_id', CAST(channel_id AS BIGINT) FROM fact
        WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels)
)
SELECT relation, key_value, count(*) AS child_rows FROM child GROUP BY relation, key_value
