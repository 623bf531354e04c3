-- Account numbers held by two or more accounts of the account dimension.
WITH accounts AS (
    SELECT DISTINCT ON (account_id) account_id, account_no FROM bank_accounts WHERE account_id IS NOT NULL
)
SELECT account_no, count(DISTINCT account_id) AS account_count, list_sort(list(DISTINCT account_id)) AS account_ids
FROM accounts WHERE account_no IS NOT NULL
GROUP BY account_no HAVING count(DISTINCT account_id) > 1
