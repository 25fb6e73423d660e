SELECT DISTINCT db, invoice_id, read_seq,
    struct_pack(buyer_id, pay_status, amount, memo, due_day, created_ms, updated_us, settled_ns) AS vals
FROM invoice_snapshot
