SELECT db, tbl,
    count(*) FILTER (op IN ('c', 'r')) AS append_rows,
    count(*) FILTER (op = 'u') AS merge_rows,
    count(*) FILTER (op = 'd') AS delete_rows,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM logged_changes JOIN listed_databases USING (db)
GROUP BY ALL
