SELECT db, invoice_id, last_seq, is_deleted, applied_at,
    CASE WHEN NOT is_deleted THEN
        struct_pack(buyer_id, pay_status, amount, memo, due_day, created_ms, updated_us, settled_ns)
    END AS vals
FROM invoice_replica
