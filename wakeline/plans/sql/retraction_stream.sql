WITH signed AS (
    SELECT seq, db, invoice_id, 1 AS sign, vals FROM invoice_writes
    UNION ALL
    SELECT seq, db, invoice_id, -1, lag(vals) OVER (PARTITION BY db, invoice_id ORDER BY seq) FROM invoice_writes
)
SELECT seq, db, invoice_id, sign, vals.*
FROM signed
WHERE vals IS NOT NULL
