-- First portal whose domain occurs in each distinct stored URL.
SELECT listing_url,
       CASE WHEN contains(listing_url, 'krovy-reality.example') THEN 'krovy'
            WHEN contains(listing_url, 'bytnik.example') THEN 'bytnik'
            WHEN contains(listing_url, 'domeo.example') THEN 'domeo'
            WHEN contains(listing_url, 'realitka.example') THEN 'realitka'
            WHEN contains(listing_url, 'mapabytu.example') THEN 'mapabytu'
            WHEN contains(listing_url, 'dumabyt.example') THEN 'dum_a_byt' END AS portal
FROM (SELECT DISTINCT listing_url FROM raw_ads)
