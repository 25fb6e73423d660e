-- The distinct row changes. Unlike the library, DuckDB also accepts NaN and repeated names as JSON.
WITH parsed AS (
    SELECT DISTINCT seq, received_at, payload, try_cast(payload AS JSON) AS line FROM change_log
)
SELECT seq, received_at, payload,
    line ->> '$.source.db' AS db,
    line ->> '$.source.table' AS tbl,
    line ->> '$.op' AS op,
    CASE WHEN json_type(line, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(line ->> '$.ts_ms' AS BIGINT)
    END AS ts_ms
FROM parsed
WHERE coalesce(json_type(line, '$.historyRecord'), 'NULL') = 'NULL'
    AND json_type(line, '$.source.db') = 'VARCHAR'
    AND json_type(line, '$.source.table') = 'VARCHAR'
    AND op IN ('c', 'r', 'u', 'd')
    AND json_type(line, CASE WHEN op = 'd' THEN '$.before' ELSE '$.after' END) = 'OBJECT'
