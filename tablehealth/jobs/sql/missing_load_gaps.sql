-- Days without a row between the first and the last date of each table.
WITH days AS (
    SELECT DISTINCT 'ledger_lines' AS table_name, CAST(load_date AS DATE) AS day FROM ledger_lines
    UNION SELECT 'account_master', CAST(updated_on AS DATE) FROM account_master
    UNION SELECT 'meter_events', CAST(ingest_ts AS DATE) FROM meter_events
    UNION SELECT 'feed_raw', CAST(received_on AS DATE) FROM feed_raw
), steps AS (
    SELECT table_name, day, lead(day) OVER (PARTITION BY table_name ORDER BY day) AS next
    FROM days WHERE day IS NOT NULL
)
SELECT table_name, CAST(day + 1 AS DATE) AS gap_start, CAST(next - 1 AS DATE) AS gap_end, CAST(next - day - 1 AS INTEGER) AS missing_days
FROM steps WHERE next - day > 1
