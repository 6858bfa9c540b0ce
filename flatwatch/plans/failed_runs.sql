-- Distinct runs that ended badly in the 24 hours up to 2024-01-31 00:00.
SELECT DISTINCT run_id, run_name, pipeline_name, status, start_timestamp, end_timestamp
FROM run_events
WHERE lower(status) IN ('failed', 'crashed', 'timedout')
  AND end_timestamp BETWEEN TIMESTAMP '2024-01-30 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
