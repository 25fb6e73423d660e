SELECT batch_id,
    count(spooled) > 0 AS in_spool,
    count(attempt_id) AS attempts,
    count(DISTINCT load_label) FILTER (outcome = 'success') AS success_labels,
    min(started_at) FILTER (outcome = 'success') AS first_success_at,
    CASE
        WHEN attempts = 0 THEN 'unsent'
        WHEN success_labels = 0 THEN 'unfinished'
        WHEN success_labels = 1 THEN 'loaded_once'
        ELSE 'loaded_again'
    END AS verdict
FROM (SELECT DISTINCT batch_id, true AS spooled FROM load_spool) FULL JOIN load_attempts USING (batch_id)
GROUP BY batch_id
