-- The profile of every ledger column within each branch.
SELECT branch_code, 'entry_id' AS column_name, count(*) AS row_count, count(*) - count("entry_id") AS null_count,
       100.0::DOUBLE * (count(*) - count("entry_id")) / count(*) AS null_pct,
       CAST(count(DISTINCT "entry_id") + max(CASE WHEN "entry_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("entry_id") AS min_text, max("entry_id") AS max_text,
       count("entry_id") = 0 AND (SELECT count("entry_id") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'line_no' AS column_name, count(*) AS row_count, count(*) - count("line_no") AS null_count,
       100.0::DOUBLE * (count(*) - count("line_no")) / count(*) AS null_pct,
       CAST(count(DISTINCT "line_no") + max(CASE WHEN "line_no" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("line_no") = 0 AND (SELECT count("line_no") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'account_id' AS column_name, count(*) AS row_count, count(*) - count("account_id") AS null_count,
       100.0::DOUBLE * (count(*) - count("account_id")) / count(*) AS null_pct,
       CAST(count(DISTINCT "account_id") + max(CASE WHEN "account_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("account_id") = 0 AND (SELECT count("account_id") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'posting_date' AS column_name, count(*) AS row_count, count(*) - count("posting_date") AS null_count,
       100.0::DOUBLE * (count(*) - count("posting_date")) / count(*) AS null_pct,
       CAST(count(DISTINCT "posting_date") + max(CASE WHEN "posting_date" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       strftime(min("posting_date"), '%Y-%m-%d') AS min_text, strftime(max("posting_date"), '%Y-%m-%d') AS max_text,
       count("posting_date") = 0 AND (SELECT count("posting_date") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'load_date' AS column_name, count(*) AS row_count, count(*) - count("load_date") AS null_count,
       100.0::DOUBLE * (count(*) - count("load_date")) / count(*) AS null_pct,
       CAST(count(DISTINCT "load_date") + max(CASE WHEN "load_date" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       strftime(min("load_date"), '%Y-%m-%d') AS min_text, strftime(max("load_date"), '%Y-%m-%d') AS max_text,
       count("load_date") = 0 AND (SELECT count("load_date") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'amount' AS column_name, count(*) AS row_count, count(*) - count("amount") AS null_count,
       100.0::DOUBLE * (count(*) - count("amount")) / count(*) AS null_pct,
       CAST(count(DISTINCT "amount") + max(CASE WHEN "amount" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("amount") = 0 AND (SELECT count("amount") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'amount_dec' AS column_name, count(*) AS row_count, count(*) - count("amount_dec") AS null_count,
       100.0::DOUBLE * (count(*) - count("amount_dec")) / count(*) AS null_pct,
       CAST(count(DISTINCT "amount_dec") + max(CASE WHEN "amount_dec" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("amount_dec") = 0 AND (SELECT count("amount_dec") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'currency' AS column_name, count(*) AS row_count, count(*) - count("currency") AS null_count,
       100.0::DOUBLE * (count(*) - count("currency")) / count(*) AS null_pct,
       CAST(count(DISTINCT "currency") + max(CASE WHEN "currency" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("currency") AS min_text, max("currency") AS max_text,
       count("currency") = 0 AND (SELECT count("currency") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'fx_rate' AS column_name, count(*) AS row_count, count(*) - count("fx_rate") AS null_count,
       100.0::DOUBLE * (count(*) - count("fx_rate")) / count(*) AS null_pct,
       CAST(count(DISTINCT "fx_rate") + max(CASE WHEN "fx_rate" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("fx_rate") = 0 AND (SELECT count("fx_rate") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'qty' AS column_name, count(*) AS row_count, count(*) - count("qty") AS null_count,
       100.0::DOUBLE * (count(*) - count("qty")) / count(*) AS null_pct,
       CAST(count(DISTINCT "qty") + max(CASE WHEN "qty" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("qty") = 0 AND (SELECT count("qty") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'status' AS column_name, count(*) AS row_count, count(*) - count("status") AS null_count,
       100.0::DOUBLE * (count(*) - count("status")) / count(*) AS null_pct,
       CAST(count(DISTINCT "status") + max(CASE WHEN "status" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("status") AS min_text, max("status") AS max_text,
       count("status") = 0 AND (SELECT count("status") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'memo' AS column_name, count(*) AS row_count, count(*) - count("memo") AS null_count,
       100.0::DOUBLE * (count(*) - count("memo")) / count(*) AS null_pct,
       CAST(count(DISTINCT "memo") + max(CASE WHEN "memo" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       min("memo") AS min_text, max("memo") AS max_text,
       count("memo") = 0 AND (SELECT count("memo") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'count' AS column_name, count(*) AS row_count, count(*) - count("count") AS null_count,
       100.0::DOUBLE * (count(*) - count("count")) / count(*) AS null_pct,
       CAST(count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("count") = 0 AND (SELECT count("count") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'tags' AS column_name, count(*) AS row_count, count(*) - count("tags") AS null_count,
       100.0::DOUBLE * (count(*) - count("tags")) / count(*) AS null_pct,
       CAST(count(DISTINCT "tags") + max(CASE WHEN "tags" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("tags") = 0 AND (SELECT count("tags") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'source' AS column_name, count(*) AS row_count, count(*) - count("source") AS null_count,
       100.0::DOUBLE * (count(*) - count("source")) / count(*) AS null_pct,
       CAST(count(DISTINCT "source") + max(CASE WHEN "source" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("source") = 0 AND (SELECT count("source") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
UNION ALL
SELECT branch_code, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count("updated_at") AS null_count,
       100.0::DOUBLE * (count(*) - count("updated_at")) / count(*) AS null_pct,
       CAST(count(DISTINCT "updated_at") + max(CASE WHEN "updated_at" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       count("updated_at") = 0 AND (SELECT count("updated_at") FROM ledger_lines) > 0 AS is_dropped
FROM ledger_lines GROUP BY branch_code
