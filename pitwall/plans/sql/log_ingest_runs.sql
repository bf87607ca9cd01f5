-- One run-log row per run and source: logging time, datasets and outcome.
SELECT run_id, source, max(logged_at) AS start_time, max(logged_at) AS end_time,
       CASE WHEN count(*) FILTER (WHERE status = 'error') > 0 THEN 'failed'
            WHEN count(*) FILTER (WHERE status = 'quarantined') > 0 THEN 'partial'
            ELSE 'success' END AS status,
       count(DISTINCT dataset) AS datasets_processed,
       arg_max(error_message, logged_at) FILTER (WHERE error_message IS NOT NULL)
           AS error_message
FROM ingest_objects
GROUP BY run_id, source
