SELECT seq, db, invoice_id,
    lag(seq) OVER in_order AS previous_seq,
    CASE
        WHEN op = 'c' THEN CASE WHEN NOT lag(is_delete) OVER in_order THEN 'double_insert' END
        WHEN lag(is_delete) OVER in_order THEN 'missing_insert'
        WHEN lag(vals) OVER in_order IS DISTINCT FROM before_vals THEN 'stale_before'
    END AS problem
FROM invoice_writes
WINDOW in_order AS (PARTITION BY db, invoice_id ORDER BY seq)
QUALIFY previous_seq IS NOT NULL AND problem IS NOT NULL
    AND (op = 'c' OR (op IN ('u', 'd') AND before_id = invoice_id))
