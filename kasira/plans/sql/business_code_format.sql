-- Customer codes, transaction codes and reference numbers that differ from the form their ids imply.
WITH customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_code FROM bank_customers WHERE customer_id IS NOT NULL
), fact AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, transaction_code, reference_no,
        TRY_CAST(transaction_date AS DATE) AS transaction_date
    FROM bank_txns WHERE transaction_id IS NOT NULL
), codes AS (
    SELECT 'dim_customers' AS table_name, customer_id AS entity_id, 'customer_code' AS column_name,
           customer_code AS actual, printf('CST%06d', customer_id) AS expected
    FROM customers
    UNION ALL
    SELECT 'fact_transactions', transaction_id, 'transaction_code', transaction_code, printf('TRX%010d', transaction_id)
    FROM fact
    UNION ALL
    SELECT 'fact_transactions', transaction_id, 'reference_no', reference_no,
           'REF' || strftime(transaction_date, '%Y%m%d') || printf('%08d', transaction_id % 100000000)
    FROM fact
)
SELECT * FROM codes WHERE actual IS NOT NULL AND actual IS DISTINCT FROM expected
