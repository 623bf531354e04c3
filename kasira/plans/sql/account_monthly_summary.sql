-- Per account and month: count, incoming, outgoing and net value.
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
)
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS transaction_count,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'PEMBAYARAN', 'TARIK_TUNAI'), false)), 0) AS DECIMAL(28,2)) AS incoming_value,
       CAST(coalesce(sum(amount) FILTER (WHERE coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'PEMBAYARAN', 'TARIK_TUNAI'), false)), 0) AS DECIMAL(28,2)) AS outgoing_value,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'PEMBAYARAN', 'TARIK_TUNAI'), false)), 0)
            - coalesce(sum(amount) FILTER (WHERE coalesce(transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'PEMBAYARAN', 'TARIK_TUNAI'), false)), 0) AS DECIMAL(28,2)) AS net_flow
FROM fact WHERE account_id IS NOT NULL GROUP BY 1, 2
