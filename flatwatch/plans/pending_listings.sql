-- Raw listings, active or not, with no attribute row.
SELECT listing_id, source_portal, listing_url, ad_text, is_active
FROM raw_ads
WHERE listing_id NOT IN (SELECT listing_id FROM ad_attributes)
