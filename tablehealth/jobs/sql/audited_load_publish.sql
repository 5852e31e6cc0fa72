-- The audit of every ledger load.
WITH sized AS (
    SELECT load_date, count(*) AS row_count, count_if(entry_id IS NULL OR line_no IS NULL) AS null_key_rows
    FROM ledger_lines WHERE load_date IS NOT NULL GROUP BY load_date
), judged AS (
    SELECT *, CASE WHEN count(*) OVER w >= 6 AND row_count >= 0.4::DOUBLE * avg(row_count) OVER w THEN 'published' ELSE 'held' END AS status
    FROM sized WINDOW w AS (ORDER BY load_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), versions AS (
    SELECT load_date, entry_id, line_no, l AS line, count(*) AS n
    FROM ledger_lines l WHERE load_date IS NOT NULL AND entry_id IS NOT NULL AND line_no IS NOT NULL GROUP BY ALL
), keys AS (
    SELECT load_date, entry_id, line_no, count(*) AS versions, sum(n) AS copies FROM versions GROUP BY ALL
), sound AS (
    SELECT load_date, min(load_date) OVER (PARTITION BY entry_id, line_no) AS first_load
    FROM keys JOIN judged USING (load_date) WHERE versions = 1 AND status = 'published'
)
SELECT load_date, status, row_count, null_key_rows,
       CAST(coalesce((SELECT sum(copies) FROM keys k WHERE k.load_date = j.load_date AND versions > 1), 0) AS BIGINT) AS conflicting_rows,
       (SELECT count(*) FROM sound s WHERE s.load_date = j.load_date AND first_load = load_date) AS new_keys,
       (SELECT count(*) FROM sound s WHERE s.load_date = j.load_date AND first_load < load_date) AS replaced_keys
FROM judged j
