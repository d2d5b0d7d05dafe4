-- Consecutive scrapes of a listing-day whose availability or price text differ.
WITH d AS (SELECT DISTINCT listing_id, date, scraped_at, available, price FROM calendar),
p AS (SELECT listing_id, date,
             lag(scraped_at) OVER w AS old_scraped_at, scraped_at AS new_scraped_at,
             lag(available) OVER w AS old_available, available AS new_available,
             lag(price) OVER w AS old_price, price AS new_price
      FROM d WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at))
SELECT * FROM p
WHERE old_scraped_at IS NOT NULL
  AND (old_available IS DISTINCT FROM new_available OR old_price IS DISTINCT FROM new_price)
