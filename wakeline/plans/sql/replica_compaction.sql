WITH judged AS (
    SELECT *, is_deleted AND applied_at < TIMESTAMP '2024-03-08' AND NOT EXISTS (
        SELECT 1 FROM invoice_writes AS w
        WHERE w.db = s.db AND w.invoice_id = s.invoice_id AND NOT w.is_delete
            AND w.seq <= s.last_seq AND w.received_at >= TIMESTAMP '2024-03-08'
    ) AS is_purged
    FROM stored_rows AS s
)
SELECT db,
    count(*) FILTER (NOT is_deleted) AS live_rows,
    count(*) FILTER (is_deleted AND NOT is_purged) AS kept_tombstones,
    count(*) FILTER (is_purged) AS purged_tombstones,
    max(last_seq) FILTER (is_purged) AS purged_through_seq
FROM judged
GROUP BY ALL
