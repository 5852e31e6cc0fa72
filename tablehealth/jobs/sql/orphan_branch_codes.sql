-- Ledger branch codes with no exact match in the branch reference table.
SELECT branch_code, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ledger_lines) AS share
FROM ledger_lines
WHERE branch_code IS NOT NULL
  AND branch_code NOT IN (SELECT branch_code FROM branch_ref WHERE branch_code IS NOT NULL)
GROUP BY branch_code
