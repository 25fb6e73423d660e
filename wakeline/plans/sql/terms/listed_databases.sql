SELECT DISTINCT member_id AS db FROM sync_config WHERE member_id IS NOT NULL
