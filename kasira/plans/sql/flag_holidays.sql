-- Calendar dimension with holidays marked from any raw row flagged true.
WITH d AS (SELECT DISTINCT TRY_CAST(full_date AS DATE) AS d FROM bank_calendar),
h AS (
    SELECT DISTINCT TRY_CAST(full_date AS DATE) AS d FROM bank_calendar WHERE lower(is_holiday) = 'true'
)
SELECT CAST(strftime(d.d, '%Y%m%d') AS INTEGER) AS date_id, d.d AS full_date, CAST(year(d.d) AS INTEGER) AS year,
       CAST(quarter(d.d) AS SMALLINT) AS quarter, CAST(month(d.d) AS SMALLINT) AS month,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September',
        'Oktober','November','Desember'][month(d.d)] AS month_name,
       CAST(weekofyear(d.d) AS INTEGER) AS week_of_year, CAST(day(d.d) AS INTEGER) AS day_of_month,
       CAST(isodow(d.d) AS SMALLINT) AS day_of_week,
       ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d.d)] AS day_name,
       isodow(d.d) >= 6 AS is_weekend, h.d IS NOT NULL AS is_holiday
FROM d LEFT JOIN h ON h.d = d.d WHERE d.d IS NOT NULL
