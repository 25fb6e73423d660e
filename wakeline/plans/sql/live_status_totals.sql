SELECT db, vals.pay_status AS pay_status, count(*) AS invoices,
    sum(vals.amount)::DECIMAL(36, 6) AS amount_sum, max(vals.amount) AS amount_max
FROM (SELECT * FROM invoice_writes QUALIFY seq = max(seq) OVER (PARTITION BY db, invoice_id))
WHERE NOT is_delete
GROUP BY ALL
