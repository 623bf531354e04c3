-- Calendar dimension recomputed from full_date, one row per date.
WITH d AS (SELECT DISTINCT TRY_CAST(full_date AS DATE) AS d FROM bank_calendar)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter, CAST(month(d) AS SMALLINT) AS month,
       ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September',
        'Oktober','November','Desember'][month(d)] AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS SMALLINT) AS day_of_week,
       ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d)] AS day_name,
       isodow(d) >= 6 AS is_weekend, false AS is_holiday
FROM d WHERE d IS NOT NULL
