-- The latest version of every non-NULL ledger key; ties broken by the other columns.
SELECT "entry_id", "line_no", "account_id", "branch_code", "posting_date", "load_date", "amount", "amount_dec", "currency", "fx_rate", "qty", "status", "memo", "count", "tags", "source", "updated_at" FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id, line_no
                               ORDER BY load_date DESC NULLS LAST, updated_at DESC NULLS LAST,
                                        account_id DESC NULLS LAST, branch_code DESC NULLS LAST,
                                        posting_date DESC NULLS LAST, amount DESC NULLS LAST,
                                        amount_dec DESC NULLS LAST, currency DESC NULLS LAST,
                                        fx_rate DESC NULLS LAST, qty DESC NULLS LAST, status DESC NULLS LAST,
                                        memo DESC NULLS LAST, "count" DESC NULLS LAST,
                                        tags DESC NULLS LAST, source DESC NULLS LAST) AS rn
  FROM ledger_lines WHERE entry_id IS NOT NULL AND line_no IS NOT NULL)
WHERE rn = 1
