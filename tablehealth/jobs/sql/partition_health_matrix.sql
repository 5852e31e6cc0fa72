-- Key, completeness and volume checks for every branch.
WITH g AS (
  SELECT branch_code, count(*) AS r,
         count_if(entry_id IS NULL) + count_if(line_no IS NULL) AS knull,
         count_if("account_id" IS NULL) AS n0,
         count_if("branch_code" IS NULL) AS n1,
         count_if("posting_date" IS NULL) AS n2,
         count_if("load_date" IS NULL) AS n3,
         count_if("amount" IS NULL) AS n4,
         count_if("amount_dec" IS NULL) AS n5,
         count_if("currency" IS NULL) AS n6,
         count_if("fx_rate" IS NULL) AS n7,
         count_if("qty" IS NULL) AS n8,
         count_if("status" IS NULL) AS n9,
         count_if("memo" IS NULL) AS n10,
         count_if("count" IS NULL) AS n11,
         count_if("tags" IS NULL) AS n12,
         count_if("source" IS NULL) AS n13,
         count_if("updated_at" IS NULL) AS n14
  FROM ledger_lines GROUP BY branch_code),
k AS (SELECT branch_code, count(*) AS n FROM ledger_lines GROUP BY branch_code, entry_id, line_no),
d AS (SELECT branch_code, count_if(n > 1) AS dups FROM k GROUP BY branch_code),
p AS (SELECT branch_code, load_date, count(*) AS n FROM ledger_lines GROUP BY branch_code, load_date),
rk AS (SELECT *, row_number() OVER (PARTITION BY branch_code ORDER BY load_date DESC NULLS LAST) AS rank FROM p),
v AS (
  SELECT branch_code, count(*) AS periods,
         max(CASE WHEN rank = 1 THEN n END) AS latest,
         avg(CASE WHEN rank > 1 THEN CAST(n AS DOUBLE) END) AS base
  FROM rk WHERE rank <= 7 GROUP BY branch_code)
SELECT g.branch_code, CAST(g.r AS BIGINT) AS row_count, CAST(d.dups AS BIGINT) AS duplicate_key_count,
       CAST(g.knull AS BIGINT) AS key_null_cells, CAST(CASE WHEN 100 * n0 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n1 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n2 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n3 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n4 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n5 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n6 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n7 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n8 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n9 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n10 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n11 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n12 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n13 > 5.0 * r THEN 1 ELSE 0 END + CASE WHEN 100 * n14 > 5.0 * r THEN 1 ELSE 0 END AS INTEGER) AS failed_columns,
       CASE WHEN v.periods < 7 THEN 'Failed' WHEN CAST(v.latest AS DOUBLE) / v.base < 0.4 THEN 'Failed' ELSE 'Passed' END AS volume_status
FROM g JOIN d ON g.branch_code IS NOT DISTINCT FROM d.branch_code
       JOIN v ON g.branch_code IS NOT DISTINCT FROM v.branch_code
