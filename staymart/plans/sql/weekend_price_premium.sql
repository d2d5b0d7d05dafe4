-- Mean Friday/Saturday and other-day prices per neighbourhood and the premium.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1), cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1), j AS (SELECT c.*, l.city AS l_city, l.neighbourhood, l.price AS listing_price FROM cal c JOIN cur l ON c.listing_id = l.id), p AS (SELECT l_city, neighbourhood, date, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) AS p FROM j WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) > 0)
SELECT * , weekend_avg / weekday_avg - 1 AS premium FROM (
  SELECT l_city AS city, neighbourhood,
         CAST(avg(CASE WHEN dayofweek(date) IN (5, 6) THEN p END) AS DOUBLE) AS weekend_avg,
         CAST(avg(CASE WHEN dayofweek(date) NOT IN (5, 6) THEN p END) AS DOUBLE) AS weekday_avg
  FROM p GROUP BY ALL)
WHERE weekend_avg IS NOT NULL AND weekday_avg IS NOT NULL
