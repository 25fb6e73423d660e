SELECT stream_key,
    sum(copies)::BIGINT AS delivered,
    count(*) AS stored,
    sum(copies - 1)::BIGINT AS dropped_copies,
    count(*) FILTER (copies > 1) AS repeated_positions
FROM (SELECT stream_key, seq, count(*) AS copies FROM change_log GROUP BY ALL)
GROUP BY ALL
