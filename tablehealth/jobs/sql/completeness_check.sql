-- NULL share of every non-key ledger column against 5%.
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS r,
         CAST(count_if("account_id" IS NULL) AS BIGINT) AS n0,
         CAST(count_if("branch_code" IS NULL) AS BIGINT) AS n1,
         CAST(count_if("posting_date" IS NULL) AS BIGINT) AS n2,
         CAST(count_if("load_date" IS NULL) AS BIGINT) AS n3,
         CAST(count_if("amount" IS NULL) AS BIGINT) AS n4,
         CAST(count_if("amount_dec" IS NULL) AS BIGINT) AS n5,
         CAST(count_if("currency" IS NULL) AS BIGINT) AS n6,
         CAST(count_if("fx_rate" IS NULL) AS BIGINT) AS n7,
         CAST(count_if("qty" IS NULL) AS BIGINT) AS n8,
         CAST(count_if("status" IS NULL) AS BIGINT) AS n9,
         CAST(count_if("memo" IS NULL) AS BIGINT) AS n10,
         CAST(count_if("count" IS NULL) AS BIGINT) AS n11,
         CAST(count_if("tags" IS NULL) AS BIGINT) AS n12,
         CAST(count_if("source" IS NULL) AS BIGINT) AS n13,
         CAST(count_if("updated_at" IS NULL) AS BIGINT) AS n14
  FROM ledger_lines),
u AS (SELECT r, unnest([{'pos': 0, 'column_name': 'account_id', 'n': n0}, {'pos': 1, 'column_name': 'branch_code', 'n': n1}, {'pos': 2, 'column_name': 'posting_date', 'n': n2}, {'pos': 3, 'column_name': 'load_date', 'n': n3}, {'pos': 4, 'column_name': 'amount', 'n': n4}, {'pos': 5, 'column_name': 'amount_dec', 'n': n5}, {'pos': 6, 'column_name': 'currency', 'n': n6}, {'pos': 7, 'column_name': 'fx_rate', 'n': n7}, {'pos': 8, 'column_name': 'qty', 'n': n8}, {'pos': 9, 'column_name': 'status', 'n': n9}, {'pos': 10, 'column_name': 'memo', 'n': n10}, {'pos': 11, 'column_name': 'count', 'n': n11}, {'pos': 12, 'column_name': 'tags', 'n': n12}, {'pos': 13, 'column_name': 'source', 'n': n13}, {'pos': 14, 'column_name': 'updated_at', 'n': n14}]) AS s FROM c)
SELECT s.column_name AS column_name, s.n AS null_count, r AS row_count,
       CAST(s.n AS DOUBLE) * 100.0 / r AS null_pct,
       CAST(trunc(CAST(100 * s.n AS DOUBLE) / r) AS BIGINT) AS null_pct_floor,
       CASE WHEN 100 * s.n > 5.0 * r THEN 'Failed' ELSE 'Passed' END AS column_status,
       CASE WHEN max(CASE WHEN 100 * s.n > 5.0 * r THEN 1 ELSE 0 END) OVER () = 1
            THEN 'Failed' ELSE 'Passed' END AS status
FROM u
