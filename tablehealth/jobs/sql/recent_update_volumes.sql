-- Row counts of the latest seven load dates.
WITH f AS (SELECT load_date AS v, count(*) AS n FROM ledger_lines GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST) AS rk FROM f)
SELECT CAST(rk AS INTEGER) AS recency_rank, v AS update_value, CAST(n AS BIGINT) AS row_count
FROM r WHERE rk <= 7
