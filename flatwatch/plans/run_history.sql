-- One finished row per run id: latest end, then greatest status.
SELECT DISTINCT ON (run_id) run_id, pipeline_name, status, start_timestamp, end_timestamp
FROM run_events
WHERE start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
ORDER BY run_id, end_timestamp DESC, status DESC
