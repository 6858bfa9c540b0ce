-- Newest active listing per (folded street, price, folded layout, area); NULL keys group together.
WITH enriched AS (
    SELECT r.listing_id, r.listing_url, r.ingested_at, a.listing_price, a.area_m2, a.floor_number,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(trim(r.source_portal), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS source_portal,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(trim(a.street), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS street,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(trim(a.apartment_layout), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS apartment_layout,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(trim(a.city), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS city
    FROM raw_ads r LEFT JOIN ad_attributes a ON a.listing_id = r.listing_id
    WHERE r.is_active
)
SELECT DISTINCT ON (street, listing_price, apartment_layout, area_m2)
       listing_id, listing_url, source_portal, ingested_at, street, listing_price, apartment_layout, area_m2,
       floor_number, city
FROM enriched
ORDER BY street, listing_price, apartment_layout, area_m2, ingested_at DESC, listing_id DESC
