-- The volume rule at every load date.
WITH p AS (SELECT load_date, CAST(count(*) AS BIGINT) AS row_count FROM ledger_lines WHERE load_date IS NOT NULL GROUP BY 1),
w AS (
  SELECT *, count(row_count) OVER win AS bp, avg(CAST(row_count AS DOUBLE)) OVER win AS ba
  FROM p WINDOW win AS (ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT load_date, row_count,
       CAST(bp AS INTEGER) AS baseline_periods,
       CASE WHEN bp >= 6 THEN ba END AS baseline_avg,
       CASE WHEN bp >= 6 THEN CAST(row_count AS DOUBLE) / ba END AS ratio,
       CASE WHEN bp < 6 THEN 'Failed' WHEN CAST(row_count AS DOUBLE) / ba < 0.4 THEN 'Failed' ELSE 'Passed' END AS status
FROM w
