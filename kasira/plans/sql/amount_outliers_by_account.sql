-- Amounts more than three population standard deviations above the account mean.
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
    SELECT transaction_id, account_id, amount FROM fact WHERE account_id IS NOT NULL AND amount IS NOT NULL
),
s AS (
    SELECT account_id, avg(CAST(amount AS DOUBLE)) AS mean_amount, stddev_pop(CAST(amount AS DOUBLE)) AS stddev_amount
    FROM f GROUP BY account_id HAVING count(*) >= 10
)
SELECT f.transaction_id, f.account_id, f.amount, s.mean_amount, s.stddev_amount,
       (CAST(f.amount AS DOUBLE) - s.mean_amount) / s.stddev_amount AS z_score
FROM f JOIN s USING (account_id)
WHERE s.stddev_amount > 0 AND (CAST(f.amount AS DOUBLE) - s.mean_amount) / s.stddev_amount > 3
