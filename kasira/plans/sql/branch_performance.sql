-- Volume and value per booking branch.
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
branches AS (
    SELECT DISTINCT ON (branch_id) branch_id, branch_name, region FROM bank_branches WHERE branch_id IS NOT NULL
)
SELECT b.branch_id, b.branch_name, b.region, count(*) AS transaction_volume,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_transaction_value
FROM fact f JOIN branches b ON f.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, b.region ORDER BY total_transaction_value DESC
