WITH marked AS (
    SELECT *, seq >= (SELECT min(seq) FROM invoice_changes WHERE committed_at >= TIMESTAMP '2024-03-11') AS is_undone
    FROM invoice_writes
), earlier AS (
    SELECT * FROM marked WHERE NOT is_undone QUALIFY seq = max(seq) OVER (PARTITION BY db, invoice_id)
), undone AS (
    SELECT *, count(*) OVER one_key AS undone_writes FROM marked WHERE is_undone
    WINDOW one_key AS (PARTITION BY db, invoice_id)
    QUALIFY seq = min(seq) OVER one_key
), decided AS (
    SELECT db, invoice_id, undone.seq AS first_seq, undone_writes,
        CASE
            WHEN earlier.is_delete THEN 'delete'
            WHEN earlier.seq IS NOT NULL OR undone.op = 'r' THEN 'upsert'
            WHEN NOT undone.is_delete AND (undone.op = 'c' OR undone.is_key_change) THEN 'delete'
            WHEN undone.before_id IS NULL THEN 'manual'
            ELSE 'upsert'
        END AS action,
        CASE
            WHEN action <> 'upsert' THEN NULL
            WHEN earlier.seq IS NOT NULL THEN earlier.vals
            WHEN undone.op = 'r' THEN undone.vals
            ELSE undone.before_vals
        END AS restored
    FROM undone LEFT JOIN earlier USING (db, invoice_id)
)
SELECT db, invoice_id, action, first_seq, undone_writes, restored.* FROM decided
