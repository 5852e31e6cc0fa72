-- Deliveries whose set of lines equals that of an earlier delivery of the same file.
WITH deliveries AS (
    SELECT file_name, received_on, list_sort(list(DISTINCT {'l': line_no, 'r': raw_line})) AS lines
    FROM feed_raw GROUP BY 1, 2
), alike AS (
    SELECT *, min(received_on) OVER (PARTITION BY file_name, lines) AS first_received_on FROM deliveries
)
SELECT file_name, first_received_on, received_on AS repeated_on, CAST(len(lines) AS BIGINT) AS line_count
FROM alike WHERE received_on > first_received_on
