SELECT db, invoice_id,
    seq AS from_seq,
    lead(seq) OVER in_order AS to_seq,
    committed_at AS valid_from,
    lead(committed_at) OVER in_order AS valid_to,
    count(vals) OVER in_order AS version_no,
    lead(CASE WHEN is_delete THEN 'delete' ELSE 'upsert' END) OVER in_order AS ended_by,
    vals.*
FROM invoice_writes
WINDOW in_order AS (PARTITION BY db, invoice_id ORDER BY seq)
QUALIFY NOT is_delete
