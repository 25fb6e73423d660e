WITH followed AS (
    SELECT group_id, topic, partition_no FROM consumer_offsets
    UNION
    SELECT group_id, topic, m.partition_no FROM consumer_offsets JOIN topic_messages AS m USING (topic)
), places AS (
    SELECT * FROM followed LEFT JOIN consumer_offsets USING (group_id, topic, partition_no)
)
SELECT group_id, p.topic, p.partition_no, next_offset,
    count(msg_offset) AS pending_messages,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS pending_bytes,
    min(msg_time) AS oldest_pending_at
FROM places AS p
LEFT JOIN topic_messages AS m
    ON m.topic = p.topic AND m.partition_no = p.partition_no AND coalesce(msg_offset >= next_offset, true)
GROUP BY ALL
