-- The most recently scraped row of each listing and day.
WITH cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1)
SELECT * FROM cal
