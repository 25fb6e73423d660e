SELECT db, invoice_id, 'invoice' AS tbl, 'r' AS op,
    (SELECT min(read_seq) FROM snapshot_reads) AS seq,
    (row_number() OVER (PARTITION BY db ORDER BY invoice_id) - 1) // 100 AS chunk_no,
    vals.*
FROM (SELECT * FROM snapshot_reads QUALIFY read_seq = max(read_seq) OVER (PARTITION BY db, invoice_id))
