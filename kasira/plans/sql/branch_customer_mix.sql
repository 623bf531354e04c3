-- Customers per home branch and segment.
WITH customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, full_name, segment, branch_id,
        TRY_CAST(registration_date AS DATE) AS registration_date,
        CAST(date_part('year', age(DATE '2026-01-01', TRY_CAST(birth_date AS DATE))) AS SMALLINT) AS age
    FROM bank_customers WHERE customer_id IS NOT NULL
),
branches AS (
    SELECT DISTINCT ON (branch_id) branch_id, branch_name, region FROM bank_branches WHERE branch_id IS NOT NULL
)
SELECT c.branch_id, b.branch_name, b.region, c.segment, count(*) AS customers
FROM customers c LEFT JOIN branches b ON c.branch_id = b.branch_id
GROUP BY c.branch_id, b.branch_name, b.region, c.segment
