-- Whole ledger rows stored more than once.
SELECT "entry_id", "line_no", "account_id", "branch_code", "posting_date", "load_date", "amount", "amount_dec", "currency", "fx_rate", "qty", "status", "memo", "count", "tags", "source", "updated_at", CAST(count(*) AS BIGINT) AS copies
FROM ledger_lines GROUP BY ALL HAVING count(*) >= 2
