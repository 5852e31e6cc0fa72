-- Rows per value of each key column and of load_date.
SELECT 'entry_id' AS column_name, entry_id AS value, CAST(count(*) AS BIGINT) AS row_count FROM ledger_lines GROUP BY entry_id
UNION ALL
SELECT 'line_no', CAST(line_no AS VARCHAR), CAST(count(*) AS BIGINT) FROM ledger_lines GROUP BY line_no
UNION ALL
SELECT 'load_date', CAST(load_date AS VARCHAR), CAST(count(*) AS BIGINT) FROM ledger_lines GROUP BY load_date
