WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM logged_changes
)
SELECT db, window_start,
    count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM spread
GROUP BY ALL
