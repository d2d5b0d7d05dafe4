-- Booked nights and their effective-price revenue per neighbourhood and month.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1), cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1), j AS (SELECT c.*, l.city AS l_city, l.neighbourhood, l.price AS listing_price FROM cal c JOIN cur l ON c.listing_id = l.id)
SELECT l_city AS city, neighbourhood, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS booked_nights,
       COALESCE(sum(COALESCE(NULLIF(COALESCE(TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)), 0), 0), listing_price)), 0) AS revenue
FROM j WHERE available = 'f' GROUP BY ALL
