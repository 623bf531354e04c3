-- Rows read, NULL keys, duplicates removed and rows loaded by the feed cleaner.
WITH k AS (SELECT CASE WHEN TransactionID IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null', 'None') THEN NULL ELSE TransactionID END AS id FROM trx_feed)
SELECT 'trx_feed' AS source_table, count(*) AS rows_read, count(*) FILTER (WHERE id IS NULL) AS null_keys,
       count(id) - count(DISTINCT id) AS duplicates_removed, count(DISTINCT id) AS rows_loaded,
       'trx_sample' AS target_table
FROM k
