-- Ledger lines whose branch is active, once per stored copy.
SELECT * FROM ledger_lines
WHERE branch_code IN (SELECT branch_code FROM branch_ref WHERE is_active)
