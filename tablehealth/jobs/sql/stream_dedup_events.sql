-- The first arrival of every meter event.
SELECT "event_uid", "meter_id", "event_ts", "ingest_ts", "kind", "reading", "reading_text", "unit", "payload", "geo" FROM (
  SELECT *, row_number() OVER (PARTITION BY event_uid ORDER BY ingest_ts) AS rn FROM meter_events)
WHERE rn = 1
