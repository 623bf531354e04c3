-- Windows [t, t + 10 min) starting at an account's transaction time holding 5 or more rows.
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
    SELECT account_id, transaction_at, amount FROM fact WHERE account_id IS NOT NULL AND transaction_at IS NOT NULL
)
SELECT a.account_id, a.transaction_at AS window_start, count(*) AS txn_count,
       CAST(sum(b.amount) AS DECIMAL(28,2)) AS window_value
FROM (SELECT DISTINCT account_id, transaction_at FROM f) a
JOIN f b ON b.account_id = a.account_id AND b.transaction_at >= a.transaction_at
        AND b.transaction_at < a.transaction_at + INTERVAL 10 MINUTE
GROUP BY 1, 2 HAVING count(*) >= 5
