-- NULL count and share of every ledger column, keys included.
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS r,
         CAST(count_if("entry_id" IS NULL) AS BIGINT) AS n0,
         CAST(count_if("line_no" IS NULL) AS BIGINT) AS n1,
         CAST(count_if("account_id" IS NULL) AS BIGINT) AS n2,
         CAST(count_if("branch_code" IS NULL) AS BIGINT) AS n3,
         CAST(count_if("posting_date" IS NULL) AS BIGINT) AS n4,
         CAST(count_if("load_date" IS NULL) AS BIGINT) AS n5,
         CAST(count_if("amount" IS NULL) AS BIGINT) AS n6,
         CAST(count_if("amount_dec" IS NULL) AS BIGINT) AS n7,
         CAST(count_if("currency" IS NULL) AS BIGINT) AS n8,
         CAST(count_if("fx_rate" IS NULL) AS BIGINT) AS n9,
         CAST(count_if("qty" IS NULL) AS BIGINT) AS n10,
         CAST(count_if("status" IS NULL) AS BIGINT) AS n11,
         CAST(count_if("memo" IS NULL) AS BIGINT) AS n12,
         CAST(count_if("count" IS NULL) AS BIGINT) AS n13,
         CAST(count_if("tags" IS NULL) AS BIGINT) AS n14,
         CAST(count_if("source" IS NULL) AS BIGINT) AS n15,
         CAST(count_if("updated_at" IS NULL) AS BIGINT) AS n16
  FROM ledger_lines),
u AS (SELECT r, unnest([{'column_name': 'entry_id', 'is_key': true, 'n': n0}, {'column_name': 'line_no', 'is_key': true, 'n': n1}, {'column_name': 'account_id', 'is_key': false, 'n': n2}, {'column_name': 'branch_code', 'is_key': false, 'n': n3}, {'column_name': 'posting_date', 'is_key': false, 'n': n4}, {'column_name': 'load_date', 'is_key': false, 'n': n5}, {'column_name': 'amount', 'is_key': false, 'n': n6}, {'column_name': 'amount_dec', 'is_key': false, 'n': n7}, {'column_name': 'currency', 'is_key': false, 'n': n8}, {'column_name': 'fx_rate', 'is_key': false, 'n': n9}, {'column_name': 'qty', 'is_key': false, 'n': n10}, {'column_name': 'status', 'is_key': false, 'n': n11}, {'column_name': 'memo', 'is_key': false, 'n': n12}, {'column_name': 'count', 'is_key': false, 'n': n13}, {'column_name': 'tags', 'is_key': false, 'n': n14}, {'column_name': 'source', 'is_key': false, 'n': n15}, {'column_name': 'updated_at', 'is_key': false, 'n': n16}]) AS s FROM c)
SELECT s.column_name AS column_name, s.is_key AS is_key, s.n AS null_count,
       CAST(s.n AS DOUBLE) * 100.0 / r AS null_pct
FROM u
