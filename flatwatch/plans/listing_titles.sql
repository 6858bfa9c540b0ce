-- One display title per analysed listing; NULL parts print as None.
SELECT listing_id,
       coalesce(district, 'None') || ' - ' || coalesce(street, 'None') || ' - ' || coalesce(apartment_layout, 'None')
       || ' - ' || coalesce(CAST(area_m2 AS VARCHAR), 'None') || 'm2 - '
       || coalesce(format('{:,.2f}', listing_price), 'None') || coalesce(currency, 'None') AS title
FROM ad_attributes
