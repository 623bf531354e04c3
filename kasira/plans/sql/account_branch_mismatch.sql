-- Accounts booked at a branch other than their owner's home branch, per region of the booking branch.
WITH accounts AS (
    SELECT DISTINCT ON (account_id) account_id, customer_id, branch_id FROM bank_accounts WHERE account_id IS NOT NULL
), customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, branch_id FROM bank_customers WHERE customer_id IS NOT NULL
), branches AS (
    SELECT DISTINCT ON (branch_id) branch_id, region FROM bank_branches WHERE branch_id IS NOT NULL
)
SELECT b.region, count(*) AS accounts, count(*) FILTER (WHERE a.branch_id IS DISTINCT FROM c.branch_id) AS mismatched,
       count(*) FILTER (WHERE a.branch_id IS DISTINCT FROM c.branch_id) / count(*) AS mismatch_rate
FROM accounts a JOIN customers c ON a.customer_id = c.customer_id AND c.branch_id IS NOT NULL
LEFT JOIN branches b ON b.branch_id = a.branch_id
GROUP BY b.region
