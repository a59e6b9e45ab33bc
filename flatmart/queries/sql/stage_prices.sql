SELECT * EXCLUDE (raw) FROM {{cleaned_rows}} WHERE month IS NOT NULL AND raw.resale_price IS NOT NULL
