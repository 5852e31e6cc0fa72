-- Distinct meter events of every day; a day is closed once events more than six days younger have arrived.
SELECT CAST(event_ts AS DATE) AS event_date,
       CAST(count(DISTINCT event_uid) AS BIGINT) AS distinct_events,
       (SELECT max(CAST(event_ts AS DATE)) FROM meter_events) - CAST(event_ts AS DATE) > 6 AS closed
FROM meter_events
GROUP BY CAST(event_ts AS DATE)
