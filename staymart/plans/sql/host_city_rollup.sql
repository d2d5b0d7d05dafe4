-- Current listings, booked nights and effective-price revenue per host and city.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1),
cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1),
per_listing AS (
  SELECT c.listing_id, count(*) AS nights,
         sum(COALESCE(NULLIF(COALESCE(TRY_CAST(regexp_replace(c.price, '[$,]', '', 'g') AS DECIMAL(12,2)), 0), 0), l.price)) AS revenue
  FROM cal c JOIN cur l ON c.listing_id = l.id
  WHERE c.available = 'f'
  GROUP BY c.listing_id)
SELECT l.host_id, l.city, count(*) AS listings,
       CAST(COALESCE(sum(p.nights), 0) AS BIGINT) AS booked_nights,
       CAST(COALESCE(sum(p.revenue), 0) AS DECIMAL(32,2)) AS revenue
FROM cur l LEFT JOIN per_listing p ON p.listing_id = l.id
GROUP BY l.host_id, l.city
