-- A scope given by an empty list selects nothing.
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) = 0 AS is_empty
FROM ledger_lines WHERE FALSE
