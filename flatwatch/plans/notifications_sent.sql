-- Ledger rows written in the 24 hours up to 2024-01-31 00:00.
SELECT count(*) AS notifications_sent
FROM notifications
WHERE sent_at BETWEEN TIMESTAMP '2024-01-30 00:00:00' AND TIMESTAMP '2024-01-31 00:00:00'
