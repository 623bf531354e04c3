-- One profile row per customer: accounts, products, transaction totals and confirmed frauds.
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
customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, full_name, segment, branch_id,
        TRY_CAST(registration_date AS DATE) AS registration_date,
        CAST(date_part('year', age(DATE '2026-01-01', TRY_CAST(birth_date AS DATE))) AS SMALLINT) AS age
    FROM bank_customers WHERE customer_id IS NOT NULL
),
accounts AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id, branch_id, product_name, currency,
        CASE WHEN product_name LIKE '%Tabungan%' THEN 'TABUNGAN'
             WHEN product_name LIKE '%Deposito%' THEN 'DEPOSITO'
             WHEN product_name LIKE '%Giro%' THEN 'GIRO' ELSE 'NULL' END AS account_type
    FROM bank_accounts WHERE account_id IS NOT NULL
),
fr AS (
    SELECT transaction_id FROM (
        SELECT DISTINCT ON (transaction_id) transaction_id, lower(is_fraud) = 'true' AS is_fraud
        FROM fraud_flags WHERE transaction_id IS NOT NULL
    ) d WHERE is_fraud
),
a AS (SELECT customer_id, count(*) AS accounts, count(DISTINCT product_name) AS products FROM accounts GROUP BY 1),
t AS (
    SELECT customer_id, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28,2)) AS transaction_value,
           min(transaction_at) AS first_transaction_at, max(transaction_at) AS last_transaction_at,
           count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM fr)) AS confirmed_frauds
    FROM fact GROUP BY 1
)
SELECT c.customer_id, c.segment, c.age, coalesce(a.accounts, 0) AS accounts, coalesce(a.products, 0) AS products,
       coalesce(t.transaction_count, 0) AS transaction_count, t.transaction_value, t.first_transaction_at,
       t.last_transaction_at, coalesce(t.confirmed_frauds, 0) AS confirmed_frauds
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id LEFT JOIN t ON t.customer_id = c.customer_id
