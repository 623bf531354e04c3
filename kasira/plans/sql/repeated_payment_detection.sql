-- Pairs with equal account, type and amount at most 300 seconds apart.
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
f AS (
    SELECT transaction_id, account_id, transaction_type, amount, CAST(epoch(transaction_at) AS BIGINT) AS s
    FROM fact WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_at IS NOT NULL
)
SELECT a.transaction_id AS first_transaction_id, b.transaction_id AS second_transaction_id, a.account_id,
       a.transaction_type, a.amount, b.s - a.s AS seconds_apart
FROM f a JOIN f b ON a.account_id = b.account_id AND a.transaction_type = b.transaction_type AND a.amount = b.amount
WHERE b.s - a.s BETWEEN 0 AND 300 AND (b.s > a.s OR a.transaction_id < b.transaction_id)
