WITH states AS (
    SELECT db, closing_date, vals
    FROM invoice_writes
    JOIN (SELECT DISTINCT committed_at::DATE AS closing_date FROM invoice_writes) ON committed_at::DATE <= closing_date
    QUALIFY seq = max(seq) OVER (PARTITION BY db, invoice_id, closing_date)
)
SELECT db, closing_date, count(vals) AS live_rows, coalesce(sum(vals.amount), 0)::DECIMAL(36, 6) AS amount_sum
FROM states
GROUP BY ALL
