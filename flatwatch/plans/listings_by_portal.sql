-- Raw listings per portal ingested in the 24 hours up to 2024-01-31 00:00, both ends included.
SELECT source_portal, count(*) AS listings
FROM raw_ads
WHERE ingested_at BETWEEN TIMESTAMP '2024-01-30 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
GROUP BY source_portal
