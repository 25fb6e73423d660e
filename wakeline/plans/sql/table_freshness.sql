SELECT db, tbl,
    max(seq) AS last_seq,
    last(ts_ms ORDER BY seq) AS last_commit_ms,
    max(received_at) AS last_received_at,
    ((SELECT epoch_us(max(received_at)) FROM change_log) - epoch_us(max(received_at))) // 1000000 AS silent_seconds
FROM logged_changes JOIN listed_databases USING (db)
GROUP BY db, tbl
