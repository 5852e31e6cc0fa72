-- Every ledger line as stored.
SELECT * FROM ledger_lines
