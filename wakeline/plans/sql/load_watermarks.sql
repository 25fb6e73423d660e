WITH batches AS (
    SELECT DISTINCT batch_id, db, tbl, window_start,
        batch_id IN (SELECT batch_id FROM load_attempts WHERE outcome = 'success') AS is_loaded
    FROM load_spool
), placed AS (
    SELECT *, bool_and(is_loaded) OVER (PARTITION BY db, tbl ORDER BY window_start) AS is_complete FROM batches
)
SELECT db, tbl,
    max(window_start) FILTER (is_complete) AS complete_through,
    min(window_start) FILTER (NOT is_loaded) AS pending_since,
    count(*) FILTER (NOT is_loaded) AS pending_batches,
    count(*) FILTER (is_loaded AND NOT is_complete) AS loaded_ahead
FROM placed
GROUP BY ALL
