-- Volume check on meter events by calendar day of event time.
WITH f AS (SELECT CAST(event_ts AS DATE) AS v, count(*) AS n FROM meter_events  GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST) AS rk FROM f),
a AS (
  SELECT CAST(count(*) AS INTEGER) AS periods,
         max(CASE WHEN rk = 1 THEN v END) AS latest_value,
         CAST(max(CASE WHEN rk = 1 THEN n END) AS BIGINT) AS latest_count,
         avg(CASE WHEN rk > 1 THEN CAST(n AS DOUBLE) END) AS base
  FROM r WHERE rk <= 7)
SELECT CASE WHEN periods < 7 THEN 'Failed'
            WHEN CAST(latest_count AS DOUBLE) / base < 0.4 THEN 'Failed' ELSE 'Passed' END AS status,
       latest_value, latest_count, periods AS periods_used,
       CASE WHEN periods >= 7 THEN base END AS baseline_avg,
       CASE WHEN periods >= 7 THEN CAST(latest_count AS DOUBLE) / base END AS ratio,
       CASE WHEN periods >= 7 THEN CAST(latest_count AS DOUBLE) / base < 0.4 END AS below_threshold,
       CASE WHEN periods < 7 THEN printf('insufficient history: %d of the %d update periods needed (latest and %d before it)', periods, 7, 6) END AS message
FROM a
