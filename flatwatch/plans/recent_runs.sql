-- Distinct runs of the monitored pipelines started in the 24 hours up to 2024-01-31 00:00.
SELECT DISTINCT run_id, run_name, pipeline_name, status, start_timestamp, end_timestamp
FROM run_events
WHERE pipeline_name IN ('download-krovy-data', 'download-bytnik-data', 'download-domeo-data',
                        'download-realitka-data', 'download-mapabytu-data', 'download-dum-a-byt-data',
                        'process-raw-ads', 'run-listing-models', 'notify-trackers', 'daily-summary')
  AND start_timestamp BETWEEN TIMESTAMP '2024-01-30 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
