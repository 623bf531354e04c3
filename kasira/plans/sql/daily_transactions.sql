-- Fact volume and value per calendar date with rows.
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
dates AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS SMALLINT) AS month,
           ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September',
            'Oktober','November','Desember'][month(d)] AS month_name,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year, isodow(d) AS day_of_week
    FROM (SELECT DISTINCT TRY_CAST(full_date AS DATE) AS d FROM bank_calendar) s
    WHERE d IS NOT NULL
)
SELECT d.full_date, count(*) AS transaction_volume, CAST(sum(f.amount) AS DECIMAL(28,2)) AS total_transaction_value
FROM fact f JOIN dates d ON f.transaction_date_id = d.date_id
GROUP BY d.full_date ORDER BY d.full_date
