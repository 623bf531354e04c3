-- Volume and value per channel name and built category.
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
channels AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_name,
        CASE WHEN channel_code IN ('ATM', 'TELLER', 'EDC') THEN 'PHYSICAL'
             WHEN channel_code IN ('MB', 'IB', 'CS') THEN 'DIGITAL' END AS channel_category,
        coalesce(channel_category = 'DIGITAL', false) AS is_digital
    FROM bank_channels WHERE channel_id IS NOT NULL
)
SELECT c.channel_name, c.channel_category, count(*) AS transaction_volume,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS transaction_value
FROM fact f JOIN channels c ON f.channel_id = c.channel_id
GROUP BY c.channel_name, c.channel_category ORDER BY transaction_volume DESC
