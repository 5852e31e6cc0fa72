-- Each ledger load checked on its own and against the loads before it.
WITH b AS (SELECT * FROM ledger_lines WHERE load_date IS NOT NULL),
per AS (
  SELECT load_date, CAST(count(*) AS BIGINT) AS row_count,
         CAST(count_if(entry_id IS NULL) + count_if(line_no IS NULL) AS BIGINT) AS key_null_cells
  FROM b GROUP BY 1),
k AS (
  SELECT load_date, entry_id, line_no, count(*) AS n FROM b
  WHERE entry_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL),
dk AS (SELECT load_date, count_if(n >= 2) AS dups FROM k GROUP BY 1),
seen AS (
  SELECT k.load_date, count(*) AS seen FROM k
  WHERE EXISTS (SELECT 1 FROM k AS e WHERE e.entry_id = k.entry_id AND e.line_no = k.line_no
                AND e.load_date < k.load_date)
  GROUP BY 1),
w AS (
  SELECT per.*, count(row_count) OVER win AS bp, avg(CAST(row_count AS DOUBLE)) OVER win AS ba
  FROM per WINDOW win AS (ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT w.load_date, w.row_count, w.key_null_cells,
       CAST(coalesce(dk.dups, 0) AS BIGINT) AS dup_keys_in_load,
       CAST(coalesce(seen.seen, 0) AS BIGINT) AS keys_seen_before,
       CASE WHEN bp < 6 THEN 'Failed' WHEN CAST(row_count AS DOUBLE) / ba < 0.4 THEN 'Failed' ELSE 'Passed' END AS volume_status
FROM w LEFT JOIN dk USING (load_date) LEFT JOIN seen USING (load_date)
