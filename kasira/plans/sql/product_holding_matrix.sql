-- Customers by which account families they hold.
WITH customers AS (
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
held AS (
    SELECT c.customer_id,
           coalesce(bool_or(a.account_type = 'TABUNGAN'), false) AS has_tabungan,
           coalesce(bool_or(a.account_type = 'GIRO'), false) AS has_giro,
           coalesce(bool_or(a.account_type = 'DEPOSITO'), false) AS has_deposito
    FROM customers c LEFT JOIN accounts a ON a.customer_id = c.customer_id GROUP BY c.customer_id
)
SELECT has_tabungan, has_giro, has_deposito, count(*) AS customers FROM held GROUP BY 1, 2, 3
