WITH latest AS (
    SELECT * FROM snapshot_reads QUALIFY read_seq = max(read_seq) OVER (PARTITION BY db, invoice_id)
), disputed AS (
    SELECT db, invoice_id, read_seq, last_seq, latest.vals AS ours, stored_rows.vals AS theirs
    FROM latest FULL JOIN stored_rows USING (db, invoice_id)
    WHERE latest.vals IS DISTINCT FROM stored_rows.vals
)
SELECT db, invoice_id,
    CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS NULL THEN 'extra' ELSE 'different' END AS problem,
    CASE WHEN problem = 'different' THEN concat_ws(
        ',',
        CASE WHEN ours.buyer_id IS DISTINCT FROM theirs.buyer_id THEN 'buyer_id' END,
        CASE WHEN ours.pay_status IS DISTINCT FROM theirs.pay_status THEN 'pay_status' END,
        CASE WHEN ours.amount IS DISTINCT FROM theirs.amount THEN 'amount' END,
        CASE WHEN ours.memo IS DISTINCT FROM theirs.memo THEN 'memo' END,
        CASE WHEN ours.due_day IS DISTINCT FROM theirs.due_day THEN 'due_day' END,
        CASE WHEN ours.created_ms IS DISTINCT FROM theirs.created_ms THEN 'created_ms' END,
        CASE WHEN ours.updated_us IS DISTINCT FROM theirs.updated_us THEN 'updated_us' END,
        CASE WHEN ours.settled_ns IS DISTINCT FROM theirs.settled_ns THEN 'settled_ns' END
    ) END AS differing_columns,
    EXISTS (
        SELECT 1 FROM invoice_writes AS w
        WHERE w.db = d.db AND w.invoice_id = d.invoice_id AND CASE
            WHEN read_seq IS NULL THEN seq > last_seq
            WHEN last_seq IS NULL THEN seq <= read_seq
            ELSE seq > least(read_seq, last_seq) AND seq <= greatest(read_seq, last_seq)
        END
    ) AS timing_explains
FROM disputed AS d
