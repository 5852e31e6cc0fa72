SELECT meter_id, event_ts AS silent_since, next_ts AS resumed_at
FROM (
    SELECT meter_id, event_ts, lead(event_ts) OVER (PARTITION BY meter_id ORDER BY event_ts) AS next_ts
    FROM (SELECT DISTINCT meter_id, event_ts FROM meter_events WHERE event_ts IS NOT NULL)
)
WHERE coalesce(next_ts, (SELECT max(event_ts) FROM meter_events)) > event_ts + INTERVAL 72 HOURS
