-- Display attributes of each URL's lowest listing id, when that listing has attributes.
WITH first_id AS (SELECT listing_url, min(listing_id) AS listing_id FROM raw_ads GROUP BY listing_url)
SELECT f.listing_url, f.listing_id, a.district, a.street, a.apartment_layout, a.area_m2, a.listing_price, a.currency
FROM first_id f JOIN ad_attributes a ON a.listing_id = f.listing_id
