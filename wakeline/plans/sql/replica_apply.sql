WITH last_writes AS (
    SELECT * FROM invoice_writes QUALIFY seq = max(seq) OVER (PARTITION BY db, invoice_id)
), decided AS (
    SELECT db, invoice_id, greatest(last_seq, seq) AS winning_seq,
        CASE
            WHEN seq IS NULL OR seq <= last_seq THEN 'kept'
            WHEN is_delete THEN 'deleted'
            WHEN NOT is_deleted THEN 'updated'
            ELSE 'inserted'
        END AS merge_action,
        CASE WHEN merge_action = 'kept' THEN stored_rows.vals ELSE last_writes.vals END AS winner
    FROM stored_rows FULL JOIN last_writes USING (db, invoice_id)
)
SELECT db, invoice_id, winning_seq AS last_seq, winner IS NULL AS is_deleted, merge_action, winner.*
FROM decided
