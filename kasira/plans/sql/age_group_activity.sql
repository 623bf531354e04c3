-- Customers, volume and value per customer age band.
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
)
SELECT CASE WHEN c.age < 30 THEN 'Young' WHEN c.age <= 45 THEN 'Middle' WHEN c.age <= 60 THEN 'Senior'
            ELSE 'Elder' END AS age_group,
       count(DISTINCT c.customer_id) AS customers, count(*) AS transaction_volume,
       CAST(sum(f.amount) AS DECIMAL(28,2)) AS transaction_value
FROM fact f JOIN customers c ON f.customer_id = c.customer_id GROUP BY 1
