-- Keys in two or more rows; NULL groups with NULL.
SELECT entry_id, line_no, CAST(count(*) AS BIGINT) AS row_count
FROM ledger_lines GROUP BY entry_id, line_no HAVING count(*) > 1
