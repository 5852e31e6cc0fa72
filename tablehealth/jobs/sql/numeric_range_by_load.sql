-- Numeric profile of each numeric non-key column within each load.
SELECT "load_date", 'account_id' AS column_name, CAST(min("account_id") AS DOUBLE) AS min_value, CAST(max("account_id") AS DOUBLE) AS max_value, avg(CAST("account_id" AS DOUBLE)) AS avg_value, CAST(count("account_id") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("account_id") > 0
UNION ALL
SELECT "load_date", 'amount' AS column_name, CAST(min("amount") AS DOUBLE) AS min_value, CAST(max("amount") AS DOUBLE) AS max_value, avg(CAST("amount" AS DOUBLE)) AS avg_value, CAST(count("amount") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("amount") > 0
UNION ALL
SELECT "load_date", 'amount_dec' AS column_name, CAST(min("amount_dec") AS DOUBLE) AS min_value, CAST(max("amount_dec") AS DOUBLE) AS max_value, CAST(sum("amount_dec") AS DOUBLE) / count("amount_dec") AS avg_value, CAST(count("amount_dec") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("amount_dec") > 0
UNION ALL
SELECT "load_date", 'fx_rate' AS column_name, CAST(min("fx_rate") AS DOUBLE) AS min_value, CAST(max("fx_rate") AS DOUBLE) AS max_value, avg(CAST("fx_rate" AS DOUBLE)) AS avg_value, CAST(count("fx_rate") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("fx_rate") > 0
UNION ALL
SELECT "load_date", 'qty' AS column_name, CAST(min("qty") AS DOUBLE) AS min_value, CAST(max("qty") AS DOUBLE) AS max_value, avg(CAST("qty" AS DOUBLE)) AS avg_value, CAST(count("qty") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("qty") > 0
UNION ALL
SELECT "load_date", 'count' AS column_name, CAST(min("count") AS DOUBLE) AS min_value, CAST(max("count") AS DOUBLE) AS max_value, avg(CAST("count" AS DOUBLE)) AS avg_value, CAST(count("count") AS BIGINT) AS value_count
FROM ledger_lines GROUP BY "load_date" HAVING count("count") > 0
