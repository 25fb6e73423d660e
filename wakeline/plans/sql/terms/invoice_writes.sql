-- One row per write. vals holds the value columns, and is null for a delete.
WITH usable AS (
    SELECT DISTINCT *,
        CASE WHEN op = 'd' THEN before_row ELSE after_row END AS image,
        coalesce(op = 'u' AND before_row.invoice_id <> after_row.invoice_id, false) AS is_key_change
    FROM invoice_changes
    WHERE op IN ('c', 'r', 'u', 'd')
        AND CASE WHEN op = 'd' THEN before_row.invoice_id ELSE after_row.invoice_id END IS NOT NULL
), sides AS (
    SELECT *, image.invoice_id AS invoice_id, op = 'd' AS is_delete FROM usable
    UNION ALL
    SELECT *, before_row.invoice_id, true FROM usable WHERE is_key_change
)
SELECT db, invoice_id, seq, op, committed_at, received_at, is_delete, is_key_change,
    before_row.invoice_id AS before_id,
    CASE WHEN NOT is_delete THEN struct_pack(
        buyer_id := image.buyer_id, pay_status := image.pay_status, amount := image.amount,
        memo := image.memo, due_day := image.due_day, created_ms := image.created_ms,
        updated_us := image.updated_us, settled_ns := image.settled_ns
    ) END AS vals,
    struct_pack(
        buyer_id := before_row.buyer_id, pay_status := before_row.pay_status, amount := before_row.amount,
        memo := before_row.memo, due_day := before_row.due_day, created_ms := before_row.created_ms,
        updated_us := before_row.updated_us, settled_ns := before_row.settled_ns
    ) AS before_vals
FROM sides
