-- Raw listings still marked active.
SELECT * FROM raw_ads WHERE is_active
