WITH kept AS (
    SELECT date_trunc('second', committed_at) AS window_start, db, invoice_id, seq,
        CASE WHEN is_delete THEN 'DELETE' WHEN op = 'u' THEN 'MERGE' ELSE 'APPEND' END AS merge_type,
        count(*) OVER key_in_window - 1 AS folded
    FROM invoice_writes
    WINDOW key_in_window AS (PARTITION BY date_trunc('second', committed_at), db, invoice_id)
    QUALIFY seq = max(seq) OVER key_in_window
)
SELECT window_start, db, merge_type, count(*) AS row_count,
    string_agg(invoice_id::VARCHAR, ',' ORDER BY invoice_id) AS invoice_ids,
    max(seq) AS last_seq, sum(folded)::BIGINT AS folded_writes
FROM kept
GROUP BY ALL
