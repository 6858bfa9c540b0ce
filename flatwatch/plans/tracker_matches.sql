-- Tracker matches stated directly, as an independent check of the Spark plan:
-- newest active listing per (folded street, price, folded layout, area) via
-- DISTINCT ON, trackers with defaulted bounds and folded distinct streets, and
-- list membership instead of an exploded equi-join.
WITH enriched AS (
    SELECT r.listing_id, r.listing_url, r.ingested_at, a.listing_price, a.area_m2, a.floor_number,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(
               trim(a.street), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS street,
           lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(
               trim(a.apartment_layout), 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))) AS apartment_layout
    FROM raw_ads r LEFT JOIN ad_attributes a ON a.listing_id = r.listing_id
    WHERE r.is_active
),
dedup AS (
    SELECT DISTINCT ON (street, listing_price, apartment_layout, area_m2) *
    FROM enriched
    ORDER BY street, listing_price, apartment_layout, area_m2, ingested_at DESC, listing_id DESC
),
trk AS (
    SELECT tracker_id, customer_id,
           coalesce(min_square_meters, 0) AS min_area, coalesce(max_square_meters, 1000) AS max_area,
           coalesce(min_floor, 0) AS min_floor, coalesce(max_floor, 100) AS max_floor,
           coalesce(min_price, 0) AS min_price, coalesce(max_price, 1000000000) AS max_price,
           CASE WHEN json_valid(preferences) AND json_type(preferences) = 'OBJECT'
                     AND json_type(preferences, '$.streets') = 'ARRAY'
                THEN list_transform(json_extract_string(preferences, '$.streets[*]'),
                       lambda s: trim(replace(lower(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(
                           s, 'ß', 'ss'), 'ẞ', 'SS'), 'ł', 'l'), 'Ł', 'L'), 'ø', 'o'), 'Ø', 'O'), 'æ', 'ae'), 'Æ', 'AE'))), '"', '')))
                ELSE []::VARCHAR[] END AS streets
    FROM trackers
)
SELECT d.listing_id, d.listing_url, t.customer_id, t.tracker_id
FROM dedup d JOIN trk t
  ON list_contains(t.streets, d.street)
 AND d.area_m2 BETWEEN t.min_area AND t.max_area
 AND d.floor_number BETWEEN t.min_floor AND t.max_floor
 AND d.listing_price BETWEEN t.min_price AND t.max_price
