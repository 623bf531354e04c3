-- Digital share of each booking branch's monthly transactions.
WITH fact AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, branch_id, channel_id,
        CAST(date_trunc('month', TRY_CAST(transaction_date AS DATE)) AS DATE) AS month_start,
        TRY_CAST(amount AS DECIMAL(18,2)) AS amount
    FROM bank_txns WHERE transaction_id IS NOT NULL
), channels AS (
    SELECT DISTINCT ON (channel_id) channel_id, coalesce(channel_category = 'DIGITAL', false) AS is_digital
    FROM bank_channels WHERE channel_id IS NOT NULL
), branches AS (
    SELECT DISTINCT ON (branch_id) branch_id, branch_name, region FROM bank_branches WHERE branch_id IS NOT NULL
)
SELECT f.branch_id, b.branch_name, b.region, f.month_start, count(*) AS transaction_volume,
       count(*) FILTER (WHERE coalesce(c.is_digital, false)) AS digital_volume,
       count(*) FILTER (WHERE coalesce(c.is_digital, false)) / count(*) AS digital_share,
       CAST(sum(f.amount) FILTER (WHERE coalesce(c.is_digital, false)) AS DECIMAL(28,2)) AS digital_value
FROM fact f JOIN branches b ON b.branch_id = f.branch_id
LEFT JOIN channels c ON c.channel_id = f.channel_id
GROUP BY f.branch_id, b.branch_name, b.region, f.month_start
ORDER BY f.branch_id, f.month_start
