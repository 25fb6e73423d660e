WITH loaded AS (
    SELECT batch_id, db, tbl, window_start, min(started_at) AS first_loaded_at, max(started_at) AS last_loaded_at
    FROM load_spool JOIN load_attempts USING (batch_id)
    WHERE outcome = 'success'
    GROUP BY ALL
)
SELECT older.batch_id, db, tbl, older.window_start, older.last_loaded_at, min(newer.first_loaded_at) AS overtaken_at
FROM loaded AS older JOIN loaded AS newer USING (db, tbl)
WHERE newer.window_start > older.window_start AND newer.first_loaded_at < older.last_loaded_at
GROUP BY ALL
