-- Advertised price against the median positive current calendar price per listing.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1), cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1), m AS (SELECT listing_id, quantile_cont(CAST(TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) AS DOUBLE), 0.5) AS median_calendar_price
                FROM cal WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) > 0 GROUP BY listing_id)
SELECT l.id, l.price AS list_price, m.median_calendar_price,
       CASE WHEN l.price IS NULL OR l.price = 0 THEN NULL ELSE m.median_calendar_price / CAST(l.price AS DOUBLE) END AS ratio
FROM cur l JOIN m ON m.listing_id = l.id
