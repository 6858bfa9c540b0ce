-- First name and e-mail of each tracker's existing customer.
SELECT t.tracker_id, t.customer_id, c.first_name, c.email
FROM trackers t JOIN customers c ON c.customer_id = t.customer_id
