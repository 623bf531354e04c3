-- Fact rows whose balance_after differs from balance_before and the signed amount.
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
e AS (
    SELECT transaction_id, transaction_type, balance_before, amount, balance_after,
           CAST(CASE WHEN coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'PEMBAYARAN', 'TARIK_TUNAI'), false) THEN balance_before - amount ELSE balance_before + amount END
                AS DECIMAL(19,2)) AS expected_balance_after
    FROM fact
    WHERE balance_before IS NOT NULL AND amount IS NOT NULL AND balance_after IS NOT NULL
)
SELECT *, CAST(balance_after - expected_balance_after AS DECIMAL(20,2)) AS difference
FROM e WHERE balance_after <> expected_balance_after
