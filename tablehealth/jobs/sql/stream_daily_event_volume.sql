-- Daily meter-event counts by event time, with late arrivals.
SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event_uid) AS BIGINT) AS distinct_events,
       CAST(count_if(CAST(ingest_ts AS DATE) > CAST(event_ts AS DATE)) AS BIGINT) AS late_rows
FROM meter_events GROUP BY 1
