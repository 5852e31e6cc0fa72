-- Row and NULL counts of every meter-event column.
SELECT column_name, row_count, null_count, null_pct FROM (
SELECT 0 AS pos, 'event_uid' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("event_uid" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("event_uid" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 1 AS pos, 'meter_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("meter_id" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("meter_id" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 2 AS pos, 'event_ts' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("event_ts" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("event_ts" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 3 AS pos, 'ingest_ts' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("ingest_ts" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("ingest_ts" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 4 AS pos, 'kind' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("kind" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("kind" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 5 AS pos, 'reading' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("reading" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("reading" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 6 AS pos, 'reading_text' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("reading_text" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("reading_text" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 7 AS pos, 'unit' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("unit" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("unit" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 8 AS pos, 'payload' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("payload" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("payload" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
UNION ALL
SELECT 9 AS pos, 'geo' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if("geo" IS NULL) AS BIGINT) AS null_count,
       CAST(count_if("geo" IS NULL) AS DOUBLE) * 100.0 / count(*) AS null_pct FROM meter_events
)
