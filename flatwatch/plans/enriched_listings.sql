-- Every raw listing with its attribute row, or NULL attributes.
SELECT r.listing_id, r.source_portal, r.listing_url, r.is_active, r.ingested_at,
       a.* EXCLUDE (listing_id)
FROM raw_ads r LEFT JOIN ad_attributes a ON a.listing_id = r.listing_id
