-- Listing ids with no calendar row, with the city of their latest row.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT id, city FROM cur WHERE id NOT IN (SELECT listing_id FROM calendar WHERE listing_id IS NOT NULL)
