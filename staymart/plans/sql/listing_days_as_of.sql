-- Scraped calendar days with the listing snapshot valid on the scrape day, else the first one.
WITH days AS (
  SELECT DISTINCT listing_id, date, scraped_at,
         COALESCE(TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)), 0) AS calendar_price
  FROM calendar
), pairs AS (
  SELECT d.*, l.last_scraped, l.city, l.price AS list_price,
         row_number() OVER (
           PARTITION BY d.listing_id, d.date, d.scraped_at
           ORDER BY l.last_scraped <= CAST(d.scraped_at AS DATE) DESC,
                    CASE WHEN l.last_scraped <= CAST(d.scraped_at AS DATE) THEN l.last_scraped END DESC,
                    l.last_scraped) AS place
  FROM days d JOIN listings l ON l.id = d.listing_id
)
SELECT listing_id, date, scraped_at, last_scraped, city, calendar_price, list_price,
       COALESCE(NULLIF(calendar_price, 0), list_price) AS price
FROM pairs WHERE place = 1
