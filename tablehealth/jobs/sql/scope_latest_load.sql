-- Ledger lines of the latest load.
SELECT * FROM ledger_lines WHERE load_date = (SELECT max(load_date) FROM ledger_lines)
