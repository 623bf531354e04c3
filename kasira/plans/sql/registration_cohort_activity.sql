-- Share of each registration-year cohort transacting in 2023, 2024 and 2025.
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
cohorts AS (
    SELECT customer_id, CAST(year(registration_date) AS INTEGER) AS cohort_year
    FROM customers WHERE registration_date IS NOT NULL
),
years AS (SELECT unnest([2023, 2024, 2025]) AS activity_year),
active AS (
    SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS activity_year FROM fact
)
SELECT c.cohort_year, y.activity_year, count(DISTINCT c.customer_id) AS cohort_size,
       count(DISTINCT a.customer_id) AS active_customers,
       count(DISTINCT a.customer_id) / count(DISTINCT c.customer_id) AS activity_rate
FROM cohorts c CROSS JOIN years y
LEFT JOIN active a ON a.customer_id = c.customer_id AND a.activity_year = y.activity_year
GROUP BY 1, 2
