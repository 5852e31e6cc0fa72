-- Per-day volume verdicts on distinct meter events.
WITH p AS (SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(DISTINCT event_uid) AS BIGINT) AS event_count FROM meter_events GROUP BY 1),
w AS (
  SELECT *, count(event_count) OVER win AS bp, avg(CAST(event_count AS DOUBLE)) OVER win AS ba
  FROM p WINDOW win AS (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT event_date, event_count,
       CAST(bp AS INTEGER) AS baseline_periods,
       CASE WHEN bp >= 6 THEN ba END AS baseline_avg,
       CASE WHEN bp >= 6 THEN CAST(event_count AS DOUBLE) / ba END AS ratio,
       CASE WHEN bp < 6 THEN 'Failed' WHEN CAST(event_count AS DOUBLE) / ba < 0.4 THEN 'Failed' ELSE 'Passed' END AS status
FROM w
