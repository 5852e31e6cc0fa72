-- Key and volume checks as they read after each load, by brute force.
WITH b AS (SELECT * FROM ledger_lines WHERE load_date IS NOT NULL),
dates AS (SELECT DISTINCT load_date AS d FROM b),
x AS (SELECT dates.d, b.entry_id, b.line_no, b.load_date FROM dates JOIN b ON b.load_date <= dates.d),
agg AS (
  SELECT d, count(*) AS rows_to_date, count_if(entry_id IS NULL) + count_if(line_no IS NULL) AS knull
  FROM x GROUP BY d),
dk AS (
  SELECT d, count(*) AS dups
  FROM (SELECT d FROM x GROUP BY d, entry_id, line_no HAVING count(*) >= 2) GROUP BY d),
p AS (SELECT d, load_date, count(*) AS n FROM x GROUP BY d, load_date),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY load_date DESC) AS rk FROM p),
v AS (
  SELECT d, count(*) AS periods, max(CASE WHEN rk = 1 THEN n END) AS latest,
         avg(CASE WHEN rk > 1 THEN CAST(n AS DOUBLE) END) AS base
  FROM r WHERE rk <= 7 GROUP BY d)
SELECT agg.d AS as_of, CAST(agg.rows_to_date AS BIGINT) AS rows_to_date,
       CAST(coalesce(dk.dups, 0) AS BIGINT) AS duplicate_key_count,
       CAST(agg.knull AS BIGINT) AS key_null_cells,
       CASE WHEN v.periods < 7 THEN 'Failed' WHEN CAST(v.latest AS DOUBLE) / v.base < 0.4 THEN 'Failed'
            ELSE 'Passed' END AS volume_status
FROM agg LEFT JOIN dk USING (d) JOIN v USING (d)
