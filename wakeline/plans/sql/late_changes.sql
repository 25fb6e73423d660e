WITH compared AS (
    SELECT *, min(received_at) OVER (PARTITION BY db, invoice_id ORDER BY seq DESC) < received_at AS is_stale
    FROM invoice_writes
)
SELECT db, invoice_id, seq AS last_seq, is_delete AS is_deleted,
    count(*) FILTER (is_stale) OVER one_key AS stale_writes, vals.*
FROM compared
WINDOW one_key AS (PARTITION BY db, invoice_id)
QUALIFY seq = max(seq) OVER one_key
