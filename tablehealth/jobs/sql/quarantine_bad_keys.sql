-- Every ledger row with the reason it is quarantined, if any.
WITH d AS (
  SELECT entry_id, line_no FROM ledger_lines
  WHERE entry_id IS NOT NULL AND line_no IS NOT NULL
  GROUP BY entry_id, line_no HAVING count(*) >= 2)
SELECT l.*, CASE WHEN l.entry_id IS NULL OR l.line_no IS NULL THEN 'null_key'
                 WHEN d.entry_id IS NOT NULL THEN 'duplicate_key' END AS quarantine_reason
FROM ledger_lines l LEFT JOIN d ON l.entry_id = d.entry_id AND l.line_no = d.line_no
