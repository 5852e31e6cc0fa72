-- Type, NULLs, distinct values and extremes of every ledger column.
SELECT 'entry_id' AS column_name, 'string' AS data_type, CAST(count_if("entry_id" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "entry_id") + max(CASE WHEN "entry_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("entry_id") AS min_text, max("entry_id") AS max_text
FROM ledger_lines
UNION ALL
SELECT 'line_no' AS column_name, 'int' AS data_type, CAST(count_if("line_no" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "line_no") + max(CASE WHEN "line_no" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'account_id' AS column_name, 'bigint' AS data_type, CAST(count_if("account_id" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "account_id") + max(CASE WHEN "account_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'branch_code' AS column_name, 'string' AS data_type, CAST(count_if("branch_code" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "branch_code") + max(CASE WHEN "branch_code" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("branch_code") AS min_text, max("branch_code") AS max_text
FROM ledger_lines
UNION ALL
SELECT 'posting_date' AS column_name, 'date' AS data_type, CAST(count_if("posting_date" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "posting_date") + max(CASE WHEN "posting_date" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       strftime(min("posting_date"), '%Y-%m-%d') AS min_text, strftime(max("posting_date"), '%Y-%m-%d') AS max_text
FROM ledger_lines
UNION ALL
SELECT 'load_date' AS column_name, 'date' AS data_type, CAST(count_if("load_date" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "load_date") + max(CASE WHEN "load_date" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       strftime(min("load_date"), '%Y-%m-%d') AS min_text, strftime(max("load_date"), '%Y-%m-%d') AS max_text
FROM ledger_lines
UNION ALL
SELECT 'amount' AS column_name, 'double' AS data_type, CAST(count_if("amount" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "amount") + max(CASE WHEN "amount" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'amount_dec' AS column_name, 'decimal(18,2)' AS data_type, CAST(count_if("amount_dec" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "amount_dec") + max(CASE WHEN "amount_dec" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'currency' AS column_name, 'string' AS data_type, CAST(count_if("currency" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "currency") + max(CASE WHEN "currency" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("currency") AS min_text, max("currency") AS max_text
FROM ledger_lines
UNION ALL
SELECT 'fx_rate' AS column_name, 'float' AS data_type, CAST(count_if("fx_rate" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "fx_rate") + max(CASE WHEN "fx_rate" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'qty' AS column_name, 'int' AS data_type, CAST(count_if("qty" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "qty") + max(CASE WHEN "qty" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'status' AS column_name, 'string' AS data_type, CAST(count_if("status" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "status") + max(CASE WHEN "status" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("status") AS min_text, max("status") AS max_text
FROM ledger_lines
UNION ALL
SELECT 'memo' AS column_name, 'string' AS data_type, CAST(count_if("memo" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "memo") + max(CASE WHEN "memo" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("memo") AS min_text, max("memo") AS max_text
FROM ledger_lines
UNION ALL
SELECT 'count' AS column_name, 'int' AS data_type, CAST(count_if("count" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'tags' AS column_name, 'array<string>' AS data_type, CAST(count_if("tags" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "tags") + max(CASE WHEN "tags" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'source' AS column_name, 'struct<system:string,file:string,record:bigint>' AS data_type, CAST(count_if("source" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "source") + max(CASE WHEN "source" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
UNION ALL
SELECT 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(count_if("updated_at" IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT "updated_at") + max(CASE WHEN "updated_at" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM ledger_lines
