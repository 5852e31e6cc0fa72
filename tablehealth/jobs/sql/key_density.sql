-- Skew profile of each ledger key column.
SELECT * FROM (
  WITH f AS (SELECT "entry_id" AS v, count(*) AS n FROM ledger_lines GROUP BY 1),
  s AS (SELECT max(n) AS mx, min(n) AS mn, count(*) AS d, sum(n) AS t FROM f)
  SELECT 'entry_id' AS column_name,
         CAST((SELECT v FROM f ORDER BY n DESC, v IS NULL, v LIMIT 1) AS VARCHAR) AS most_frequent_value,
         CAST(mx AS BIGINT) AS max_count,
         CAST((SELECT v FROM f ORDER BY n ASC, v IS NULL, v LIMIT 1) AS VARCHAR) AS least_frequent_value,
         CAST(mn AS BIGINT) AS min_count,
         CAST(t AS DOUBLE) / d AS avg_count,
         CAST(d AS BIGINT) AS distinct_values,
         CAST(t AS BIGINT) AS total_rows
  FROM s)
UNION ALL

SELECT * FROM (
  WITH f AS (SELECT "line_no" AS v, count(*) AS n FROM ledger_lines GROUP BY 1),
  s AS (SELECT max(n) AS mx, min(n) AS mn, count(*) AS d, sum(n) AS t FROM f)
  SELECT 'line_no' AS column_name,
         CAST((SELECT v FROM f ORDER BY n DESC, v IS NULL, v LIMIT 1) AS VARCHAR) AS most_frequent_value,
         CAST(mx AS BIGINT) AS max_count,
         CAST((SELECT v FROM f ORDER BY n ASC, v IS NULL, v LIMIT 1) AS VARCHAR) AS least_frequent_value,
         CAST(mn AS BIGINT) AS min_count,
         CAST(t AS DOUBLE) / d AS avg_count,
         CAST(d AS BIGINT) AS distinct_values,
         CAST(t AS BIGINT) AS total_rows
  FROM s)
