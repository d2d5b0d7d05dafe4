-- Longest run of consecutive booked days per listing, earliest on ties.
WITH cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1), b AS (SELECT listing_id, date, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INT) AS island
               FROM cal WHERE available = 'f'),
r AS (SELECT listing_id, CAST(count(*) AS INT) AS streak_days, min(date) AS streak_start FROM b GROUP BY listing_id, island)
SELECT listing_id, streak_days, streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY streak_days DESC, streak_start) AS rn FROM r)
WHERE rn = 1
