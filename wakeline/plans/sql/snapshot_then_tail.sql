WITH entries AS (
    SELECT db, invoice_id, read_seq AS last_seq, 'snapshot' AS origin, vals FROM snapshot_reads
    UNION ALL
    SELECT db, invoice_id, seq, 'log', vals FROM invoice_writes
    WHERE coalesce(seq > (SELECT min(read_seq) FROM snapshot_reads), true)
)
SELECT db, invoice_id, last_seq, origin, vals.*
FROM entries
QUALIFY row_number() OVER (PARTITION BY db, invoice_id ORDER BY last_seq DESC, origin) = 1 AND vals IS NOT NULL
