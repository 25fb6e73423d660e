WITH days AS (
    SELECT committed_at::DATE AS change_date, db, invoice_id, count(*) AS write_count, max(seq) AS last_seq,
        first(is_delete OR (op = 'u' AND NOT is_key_change) ORDER BY seq) AS existed,
        last(vals ORDER BY seq) AS final_vals
    FROM invoice_writes
    GROUP BY ALL
)
SELECT change_date, db, invoice_id,
    CASE WHEN NOT existed THEN 'insert' WHEN final_vals IS NULL THEN 'delete' ELSE 'update' END AS net_op,
    write_count, last_seq, final_vals.*
FROM days
WHERE existed OR final_vals IS NOT NULL
