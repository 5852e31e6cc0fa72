-- Ledger account ids with no version in the account master.
SELECT account_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ledger_lines) AS share
FROM ledger_lines
WHERE account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM account_master WHERE account_id IS NOT NULL)
GROUP BY account_id
