-- Duplicated keys: exact re-deliveries or conflicting versions.
WITH v AS (SELECT "entry_id", "line_no", "account_id", "branch_code", "posting_date", "load_date", "amount", "amount_dec", "currency", "fx_rate", "qty", "status", "memo", "count", "tags", "source", "updated_at", count(*) AS copies FROM ledger_lines GROUP BY ALL)
SELECT entry_id, line_no, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind,
       min(load_date) AS first_load, max(load_date) AS last_load
FROM v GROUP BY entry_id, line_no HAVING sum(copies) >= 2
