-- Listings and positive-price statistics per city and room type.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT city, room_type, count(*) AS listings,
       CAST(avg(CASE WHEN price > 0 THEN price END) AS DECIMAL(16,6)) AS avg_price,
       min(CASE WHEN price > 0 THEN price END) AS min_price,
       max(CASE WHEN price > 0 THEN price END) AS max_price
FROM cur GROUP BY city, room_type
