-- Non-NULL child keys without a parent row, per declared relationship.
SELECT 'ad_attributes.listing_id' AS relation, listing_id AS value, count(*) AS child_rows
FROM ad_attributes WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM raw_ads WHERE listing_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'model_responses.listing_id', listing_id, count(*)
FROM model_responses WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM raw_ads WHERE listing_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'notifications.listing_id', listing_id, count(*)
FROM notifications WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM raw_ads WHERE listing_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'trackers.customer_id', customer_id, count(*)
FROM trackers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'subscriptions.customer_id', customer_id, count(*)
FROM subscriptions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'notifications.tracker_id', tracker_id, count(*)
FROM notifications WHERE tracker_id IS NOT NULL AND tracker_id NOT IN (SELECT tracker_id FROM trackers WHERE tracker_id IS NOT NULL) GROUP BY 2
