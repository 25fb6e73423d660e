WITH members AS (
    SELECT member_id AS db, count(*) AS entries FROM sync_config WHERE member_id IS NOT NULL GROUP BY ALL
), activity AS (
    SELECT db, count(*) AS changes, count(DISTINCT tbl) AS tables FROM logged_changes GROUP BY ALL
), known AS (
    SELECT *, translate(trim(db, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loose_name
    FROM members FULL JOIN activity USING (db)
)
SELECT db, coalesce(entries, 0) AS control_rows, coalesce(changes, 0) AS row_changes,
    coalesce(tables, 0) AS table_count,
    CASE
        WHEN entries > 0 AND changes > 0 THEN 'captured'
        WHEN entries > 0 THEN 'idle'
        WHEN count(entries) OVER (PARTITION BY loose_name) > 0 THEN 'misspelt'
        ELSE 'unlisted'
    END AS coverage
FROM known
