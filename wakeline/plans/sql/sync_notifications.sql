SELECT date_trunc('second', received_at) AS window_start, db, tbl,
    'sync_table' AS topic,
    json_object('db', db, 'table', tbl)::VARCHAR AS message,
    max(seq) AS last_seq
FROM logged_changes JOIN listed_databases USING (db)
GROUP BY ALL
