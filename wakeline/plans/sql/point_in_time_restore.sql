WITH entries AS (
    SELECT db, invoice_id, read_seq AS last_seq, 'snapshot' AS origin, vals FROM snapshot_reads
    UNION ALL
    SELECT db, invoice_id, seq, 'log', vals FROM invoice_writes
)
SELECT db, invoice_id, last_seq, vals.*
FROM entries
WHERE last_seq <= (SELECT max(seq) FROM invoice_changes WHERE committed_at < TIMESTAMP '2024-03-11')
QUALIFY row_number() OVER (PARTITION BY db, invoice_id ORDER BY last_seq DESC, origin) = 1 AND vals IS NOT NULL
