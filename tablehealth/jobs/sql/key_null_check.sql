-- NULL cells per key column, their total and the verdict.
WITH c AS (
  SELECT CAST(count_if(entry_id IS NULL) AS BIGINT) AS e, CAST(count_if(line_no IS NULL) AS BIGINT) AS l
  FROM ledger_lines)
SELECT 'entry_id' AS column_name, e AS null_count, e + l AS total_null_count,
       CASE WHEN e + l > 0 THEN 'Failed' ELSE 'Passed' END AS status FROM c
UNION ALL
SELECT 'line_no', l, e + l, CASE WHEN e + l > 0 THEN 'Failed' ELSE 'Passed' END FROM c
