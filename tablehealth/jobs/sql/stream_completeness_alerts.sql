-- NULL share of the meter events' columns for every day of the event time.
WITH days AS (
    SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n,
           count(*) - count(meter_id) AS meter_id,
           count(*) - count(ingest_ts) AS ingest_ts,
           count(*) - count(kind) AS kind,
           count(*) - count(reading) AS reading,
           count(*) - count(reading_text) AS reading_text,
           count(*) - count(unit) AS unit,
           count(*) - count(payload) AS payload,
           count(*) - count(geo) AS geo
    FROM meter_events
    GROUP BY 1
), cells AS (
    UNPIVOT days ON meter_id, ingest_ts, kind, reading, reading_text, unit, payload, geo INTO NAME column_name VALUE null_count
)
SELECT event_date, column_name, CAST(n AS BIGINT) AS row_count, CAST(null_count AS BIGINT) AS null_count,
       100.0::DOUBLE * null_count / n AS null_pct,
       CASE WHEN 100 * null_count > 5 * n THEN 'Failed' ELSE 'Passed' END AS status
FROM cells
