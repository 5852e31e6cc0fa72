-- The ten most frequent account_id values.
WITH f AS (SELECT account_id, count(*) AS n FROM ledger_lines GROUP BY account_id),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, account_id ASC NULLS LAST) AS rk FROM f)
SELECT CAST(rk AS INTEGER) AS rank, account_id, CAST(n AS BIGINT) AS row_count,
       CAST(n AS DOUBLE) / (SELECT count(*) FROM ledger_lines) AS share
FROM r WHERE rk <= 10
