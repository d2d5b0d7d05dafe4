-- Calendar rows whose price text is present but unreadable as money.
SELECT listing_id, date, scraped_at, price FROM calendar
WHERE price IS NOT NULL AND TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) IS NULL
