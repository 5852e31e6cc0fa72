-- Each load against the median of up to four earlier loads on its weekday.
WITH p AS (
  SELECT load_date, CAST(dayofweek(load_date) + 1 AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS row_count
  FROM ledger_lines WHERE load_date IS NOT NULL GROUP BY load_date),
w AS (
  SELECT *, CAST(count(row_count) OVER win AS INTEGER) AS history_loads,
         median(CAST(row_count AS DOUBLE)) OVER win AS med
  FROM p WINDOW win AS (PARTITION BY weekday ORDER BY load_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING))
SELECT load_date, weekday, row_count, history_loads,
       CASE WHEN history_loads >= 2 THEN med END AS expected_count,
       CASE WHEN history_loads >= 2 THEN CAST(row_count AS DOUBLE) / med END AS ratio,
       CASE WHEN history_loads < 2 THEN 'Learning'
            WHEN CAST(row_count AS DOUBLE) / med < 0.5 THEN 'Low'
            WHEN CAST(row_count AS DOUBLE) / med > 2.0 THEN 'High'
            ELSE 'Normal' END AS status
FROM w
