-- Four candidate keys of the ledger.
WITH a AS (SELECT count(*) AS n FROM ledger_lines GROUP BY entry_id),
     b AS (SELECT count(*) AS n FROM ledger_lines GROUP BY entry_id, line_no),
     c AS (SELECT count(*) AS n FROM ledger_lines GROUP BY entry_id, line_no, load_date),
     d AS (SELECT count(*) AS n FROM ledger_lines GROUP BY source.file, source.record),
     s AS (
       SELECT 'entry_id' AS candidate, count_if(n > 1) AS k, sum(CASE WHEN n > 1 THEN n END) AS r FROM a
       UNION ALL SELECT 'entry_id,line_no', count_if(n > 1), sum(CASE WHEN n > 1 THEN n END) FROM b
       UNION ALL SELECT 'entry_id,line_no,load_date', count_if(n > 1), sum(CASE WHEN n > 1 THEN n END) FROM c
       UNION ALL SELECT 'source.file,source.record', count_if(n > 1), sum(CASE WHEN n > 1 THEN n END) FROM d)
SELECT candidate, CAST(k AS BIGINT) AS duplicate_key_count,
       CAST(coalesce(r, 0) AS BIGINT) AS rows_in_duplicate_keys,
       CASE WHEN k > 0 THEN 'Failed' ELSE 'Passed' END AS status
FROM s
