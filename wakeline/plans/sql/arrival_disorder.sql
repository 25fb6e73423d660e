WITH compared AS (
    SELECT *, min(received_at) OVER (PARTITION BY stream_key ORDER BY seq DESC) AS overtaken_at
    FROM (SELECT DISTINCT stream_key, seq, received_at FROM change_log)
)
SELECT stream_key, received_at::DATE AS received_date,
    count(*) AS lines,
    count(*) FILTER (overtaken_at < received_at) AS late_lines,
    max(epoch_us(received_at) // 1000 - epoch_us(overtaken_at) // 1000)
        FILTER (overtaken_at < received_at) AS max_delay_ms
FROM compared
GROUP BY ALL
