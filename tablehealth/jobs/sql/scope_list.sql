-- Ledger lines of three branches, compared exactly.
SELECT * FROM ledger_lines WHERE branch_code IN ('BR003', 'BR011', 'BR027')
