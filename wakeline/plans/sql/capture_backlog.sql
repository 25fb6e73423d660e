WITH timed AS (
    SELECT ts_ms - (ts_ms % 60000 + 60000) % 60000 AS commit_minute,
        greatest(epoch_ms(date_trunc('minute', received_at)), commit_minute) AS arrival_minute
    FROM logged_changes
    WHERE ts_ms IS NOT NULL
), moments AS (
    SELECT commit_minute AS minute_ms, 1 AS growth FROM timed
    UNION ALL
    SELECT arrival_minute, -1 FROM timed
)
SELECT minute_ms,
    count(*) FILTER (growth = 1) AS committed,
    count(*) FILTER (growth = -1) AS arrived,
    (sum(sum(growth)) OVER (ORDER BY minute_ms))::BIGINT AS backlog
FROM moments
GROUP BY minute_ms
