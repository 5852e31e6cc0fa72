-- Branch BR001 on the loads of 2026-10-30 and 2026-10-31.
SELECT * FROM ledger_lines
WHERE branch_code = 'BR001' AND load_date IN (DATE '2026-10-30', DATE '2026-10-31')
