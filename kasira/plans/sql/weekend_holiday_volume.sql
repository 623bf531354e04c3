-- Average daily volume on holidays, weekends and working days.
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
cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
           CASE WHEN d IN (SELECT TRY_CAST(full_date AS DATE) FROM bank_calendar WHERE lower(is_holiday) = 'true')
                THEN 'holiday' WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM (SELECT DISTINCT TRY_CAST(full_date AS DATE) AS d FROM bank_calendar) s WHERE d IS NOT NULL
),
per AS (SELECT transaction_date_id, count(*) AS n, sum(amount) AS v FROM fact GROUP BY 1)
SELECT c.day_type, count(*) AS days, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS transaction_volume,
       CAST(sum(p.v) AS DECIMAL(28,2)) AS transaction_value,
       coalesce(sum(p.n), 0) / count(*) AS avg_daily_volume
FROM cal c LEFT JOIN per p ON p.transaction_date_id = c.date_id GROUP BY c.day_type
