-- Monthly volume, value and volume share per transaction type.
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
m AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, transaction_type,
           count(*) AS transaction_volume, CAST(sum(amount) AS DECIMAL(28,2)) AS transaction_value
    FROM fact GROUP BY 1, 2
)
SELECT month_start, transaction_type, transaction_volume, transaction_value,
       transaction_volume / sum(transaction_volume) OVER (PARTITION BY month_start) AS share_of_volume
FROM m
