WITH placed AS (
    SELECT db, tbl, seq, strlen(payload) AS size,
        (sum(size) OVER (PARTITION BY db, tbl ORDER BY seq) - size)::BIGINT // 65536 AS chunk_no
    FROM logged_changes
)
SELECT db, tbl, chunk_no, count(*) AS row_count, sum(size)::BIGINT AS byte_count,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM placed
GROUP BY ALL
