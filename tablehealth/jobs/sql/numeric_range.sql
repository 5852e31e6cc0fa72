-- Minimum, maximum and mean of each numeric non-key ledger column.
SELECT 'account_id' AS column_name, CAST(min("account_id") AS DOUBLE) AS min_value, CAST(max("account_id") AS DOUBLE) AS max_value, avg(CAST("account_id" AS DOUBLE)) AS avg_value, CAST(min("account_id") AS VARCHAR) AS min_exact, CAST(max("account_id") AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("account_id") > 0
UNION ALL
SELECT 'amount' AS column_name, CAST(min("amount") AS DOUBLE) AS min_value, CAST(max("amount") AS DOUBLE) AS max_value, avg(CAST("amount" AS DOUBLE)) AS avg_value, CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("amount") > 0
UNION ALL
SELECT 'amount_dec' AS column_name, CAST(min("amount_dec") AS DOUBLE) AS min_value, CAST(max("amount_dec") AS DOUBLE) AS max_value, CAST(sum("amount_dec") AS DOUBLE) / count("amount_dec") AS avg_value, CAST(min("amount_dec") AS VARCHAR) AS min_exact, CAST(max("amount_dec") AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("amount_dec") > 0
UNION ALL
SELECT 'fx_rate' AS column_name, CAST(min("fx_rate") AS DOUBLE) AS min_value, CAST(max("fx_rate") AS DOUBLE) AS max_value, avg(CAST("fx_rate" AS DOUBLE)) AS avg_value, CAST(NULL AS VARCHAR) AS min_exact, CAST(NULL AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("fx_rate") > 0
UNION ALL
SELECT 'qty' AS column_name, CAST(min("qty") AS DOUBLE) AS min_value, CAST(max("qty") AS DOUBLE) AS max_value, avg(CAST("qty" AS DOUBLE)) AS avg_value, CAST(min("qty") AS VARCHAR) AS min_exact, CAST(max("qty") AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("qty") > 0
UNION ALL
SELECT 'count' AS column_name, CAST(min("count") AS DOUBLE) AS min_value, CAST(max("count") AS DOUBLE) AS max_value, avg(CAST("count" AS DOUBLE)) AS avg_value, CAST(min("count") AS VARCHAR) AS min_exact, CAST(max("count") AS VARCHAR) AS max_exact
FROM ledger_lines HAVING count("count") > 0
