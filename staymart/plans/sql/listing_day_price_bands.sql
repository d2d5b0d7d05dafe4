-- Listing-days and price total per city and price band, NULL band included.
WITH d AS (
  SELECT l.city, COALESCE(NULLIF(c.cp, 0), l.price) AS price
  FROM listings l
  LEFT JOIN (SELECT listing_id, COALESCE(TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)), 0) AS cp
             FROM calendar) c ON c.listing_id = l.id)
SELECT city,
       CASE WHEN price BETWEEN 0 AND 50 THEN 1 WHEN price BETWEEN 51 AND 70 THEN 2
            WHEN price BETWEEN 71 AND 100 THEN 3 WHEN price BETWEEN 101 AND 150 THEN 4
            WHEN price BETWEEN 151 AND 2147483647 THEN 5 END AS price_range_id,
       count(*) AS listing_days, sum(price) AS price_sum
FROM d GROUP BY ALL
