-- Drift of three text and three number columns of each load against the six loads before it.
WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS r
    FROM (SELECT DISTINCT load_date FROM ledger_lines WHERE load_date IS NOT NULL)
), cells AS (
    SELECT load_date, 'branch_code' AS column_name, TRUE AS is_text, branch_code::VARCHAR AS t, NULL::DOUBLE AS v FROM ledger_lines
    UNION ALL     SELECT load_date, 'currency' AS column_name, TRUE AS is_text, currency::VARCHAR AS t, NULL::DOUBLE AS v FROM ledger_lines
    UNION ALL     SELECT load_date, 'status' AS column_name, TRUE AS is_text, status::VARCHAR AS t, NULL::DOUBLE AS v FROM ledger_lines
    UNION ALL     SELECT load_date, 'amount' AS column_name, FALSE AS is_text, NULL::VARCHAR AS t, amount::DOUBLE AS v FROM ledger_lines
    UNION ALL     SELECT load_date, 'fx_rate' AS column_name, FALSE AS is_text, NULL::VARCHAR AS t, fx_rate::DOUBLE AS v FROM ledger_lines
    UNION ALL     SELECT load_date, 'qty' AS column_name, FALSE AS is_text, NULL::VARCHAR AS t, qty::DOUBLE AS v FROM ledger_lines
), counts AS (
    SELECT r, column_name, is_text, t, v, count(*) AS n FROM cells JOIN loads USING (load_date) GROUP BY ALL
), pooled AS (
    SELECT l.r, l.load_date, c.column_name, c.is_text, c.t, c.v,
           sum(CASE WHEN c.r = l.r THEN n ELSE 0 END) AS own, sum(CASE WHEN c.r < l.r THEN n ELSE 0 END) AS before
    FROM loads l JOIN counts c ON c.r BETWEEN l.r - 6 AND l.r WHERE l.r > 6 GROUP BY ALL
), shares AS (
    SELECT *, t IS NULL AND v IS NULL AS missing,
           sum(own) FILTER (t IS NOT NULL OR v IS NOT NULL) OVER g AS own_all,
           sum(before) FILTER (t IS NOT NULL OR v IS NOT NULL) OVER g AS before_all,
           sum(own) FILTER (v IS NOT NULL) OVER (PARTITION BY r, column_name ORDER BY v NULLS FIRST) AS own_upto,
           sum(before) FILTER (v IS NOT NULL) OVER (PARTITION BY r, column_name ORDER BY v NULLS FIRST) AS before_upto
    FROM pooled WINDOW g AS (PARTITION BY r, column_name)
)
SELECT load_date, column_name,
       100.0::DOUBLE * sum(CASE WHEN missing THEN own ELSE 0 END) / sum(own) AS null_pct,
       100.0::DOUBLE * sum(CASE WHEN missing THEN before ELSE 0 END) / sum(before) AS baseline_null_pct,
       CASE WHEN is_text THEN sum(abs(own::DOUBLE / nullif(own_all, 0) - before::DOUBLE / nullif(before_all, 0))) FILTER (NOT missing) / 2
            ELSE max(abs(own_upto::DOUBLE / nullif(own_all, 0) - before_upto::DOUBLE / nullif(before_all, 0))) FILTER (NOT missing) END AS drift,
       CASE WHEN is_text THEN count(*) FILTER (NOT missing AND own > 0 AND before = 0) END AS new_values
FROM shares GROUP BY load_date, column_name, is_text
