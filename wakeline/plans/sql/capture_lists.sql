SELECT coalesce(string_agg(member_id, ',' ORDER BY member_id), '') AS database_list,
    coalesce(string_agg(member_id || '.*', ',' ORDER BY member_id), '') AS table_list,
    count(member_id) AS entry_count,
    count(DISTINCT member_id) AS database_count
FROM sync_config
