-- Minimal candidate column sets that identify the distinct ledger rows, by brute force.
WITH d AS (SELECT DISTINCT * FROM ledger_lines),
n AS (SELECT count(*) AS rows FROM d),
sets AS (
  SELECT 'entry_id' AS key_columns, 1 AS size, 1 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id" FROM d)) AS k UNION ALL
  SELECT 'line_no' AS key_columns, 1 AS size, 2 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no" FROM d)) AS k UNION ALL
  SELECT 'account_id' AS key_columns, 1 AS size, 4 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id" FROM d)) AS k UNION ALL
  SELECT 'load_date' AS key_columns, 1 AS size, 8 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "load_date" FROM d)) AS k UNION ALL
  SELECT 'updated_at' AS key_columns, 1 AS size, 16 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "updated_at" FROM d)) AS k UNION ALL
  SELECT 'amount' AS key_columns, 1 AS size, 32 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "amount" FROM d)) AS k UNION ALL
  SELECT 'entry_id,line_no' AS key_columns, 2 AS size, 3 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "line_no" FROM d)) AS k UNION ALL
  SELECT 'entry_id,account_id' AS key_columns, 2 AS size, 5 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "account_id" FROM d)) AS k UNION ALL
  SELECT 'entry_id,load_date' AS key_columns, 2 AS size, 9 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "load_date" FROM d)) AS k UNION ALL
  SELECT 'entry_id,updated_at' AS key_columns, 2 AS size, 17 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'entry_id,amount' AS key_columns, 2 AS size, 33 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "amount" FROM d)) AS k UNION ALL
  SELECT 'line_no,account_id' AS key_columns, 2 AS size, 6 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "account_id" FROM d)) AS k UNION ALL
  SELECT 'line_no,load_date' AS key_columns, 2 AS size, 10 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "load_date" FROM d)) AS k UNION ALL
  SELECT 'line_no,updated_at' AS key_columns, 2 AS size, 18 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'line_no,amount' AS key_columns, 2 AS size, 34 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "amount" FROM d)) AS k UNION ALL
  SELECT 'account_id,load_date' AS key_columns, 2 AS size, 12 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "load_date" FROM d)) AS k UNION ALL
  SELECT 'account_id,updated_at' AS key_columns, 2 AS size, 20 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'account_id,amount' AS key_columns, 2 AS size, 36 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "amount" FROM d)) AS k UNION ALL
  SELECT 'load_date,updated_at' AS key_columns, 2 AS size, 24 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "load_date", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'load_date,amount' AS key_columns, 2 AS size, 40 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "load_date", "amount" FROM d)) AS k UNION ALL
  SELECT 'updated_at,amount' AS key_columns, 2 AS size, 48 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "updated_at", "amount" FROM d)) AS k UNION ALL
  SELECT 'entry_id,line_no,account_id' AS key_columns, 3 AS size, 7 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "line_no", "account_id" FROM d)) AS k UNION ALL
  SELECT 'entry_id,line_no,load_date' AS key_columns, 3 AS size, 11 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "line_no", "load_date" FROM d)) AS k UNION ALL
  SELECT 'entry_id,line_no,updated_at' AS key_columns, 3 AS size, 19 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "line_no", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'entry_id,line_no,amount' AS key_columns, 3 AS size, 35 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "line_no", "amount" FROM d)) AS k UNION ALL
  SELECT 'entry_id,account_id,load_date' AS key_columns, 3 AS size, 13 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "account_id", "load_date" FROM d)) AS k UNION ALL
  SELECT 'entry_id,account_id,updated_at' AS key_columns, 3 AS size, 21 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "account_id", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'entry_id,account_id,amount' AS key_columns, 3 AS size, 37 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "account_id", "amount" FROM d)) AS k UNION ALL
  SELECT 'entry_id,load_date,updated_at' AS key_columns, 3 AS size, 25 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "load_date", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'entry_id,load_date,amount' AS key_columns, 3 AS size, 41 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "load_date", "amount" FROM d)) AS k UNION ALL
  SELECT 'entry_id,updated_at,amount' AS key_columns, 3 AS size, 49 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "entry_id", "updated_at", "amount" FROM d)) AS k UNION ALL
  SELECT 'line_no,account_id,load_date' AS key_columns, 3 AS size, 14 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "account_id", "load_date" FROM d)) AS k UNION ALL
  SELECT 'line_no,account_id,updated_at' AS key_columns, 3 AS size, 22 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "account_id", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'line_no,account_id,amount' AS key_columns, 3 AS size, 38 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "account_id", "amount" FROM d)) AS k UNION ALL
  SELECT 'line_no,load_date,updated_at' AS key_columns, 3 AS size, 26 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "load_date", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'line_no,load_date,amount' AS key_columns, 3 AS size, 42 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "load_date", "amount" FROM d)) AS k UNION ALL
  SELECT 'line_no,updated_at,amount' AS key_columns, 3 AS size, 50 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "line_no", "updated_at", "amount" FROM d)) AS k UNION ALL
  SELECT 'account_id,load_date,updated_at' AS key_columns, 3 AS size, 28 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "load_date", "updated_at" FROM d)) AS k UNION ALL
  SELECT 'account_id,load_date,amount' AS key_columns, 3 AS size, 44 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "load_date", "amount" FROM d)) AS k UNION ALL
  SELECT 'account_id,updated_at,amount' AS key_columns, 3 AS size, 52 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "account_id", "updated_at", "amount" FROM d)) AS k UNION ALL
  SELECT 'load_date,updated_at,amount' AS key_columns, 3 AS size, 56 AS mask, (SELECT count(*) FROM (SELECT DISTINCT "load_date", "updated_at", "amount" FROM d)) AS k
),
q AS (SELECT sets.* FROM sets, n WHERE sets.k = n.rows)
SELECT key_columns, CAST(size AS INTEGER) AS size FROM q
WHERE NOT EXISTS (SELECT 1 FROM q AS sub WHERE sub.mask <> q.mask AND (sub.mask & q.mask) = sub.mask)
