-- Ledger lines of branch BR003, compared exactly.
SELECT * FROM ledger_lines WHERE branch_code = 'BR003'
