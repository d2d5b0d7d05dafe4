-- Listings offered and bookable and mean positive price per city and day.
WITH cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1)
SELECT city, date, count(*) AS listings,
       CAST(count(*) FILTER (WHERE available = 't') AS BIGINT) AS bookable,
       CAST(avg(CASE WHEN TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) > 0 THEN TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) END) AS DOUBLE) AS avg_price
FROM cal GROUP BY city, date
