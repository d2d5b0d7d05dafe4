-- Share of bookable listing-days per city, month and weekday.
WITH cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1)
SELECT city, CAST(month(date) AS INT) AS month, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
       count(*) AS days, avg(CASE WHEN available = 't' THEN 1.0 ELSE 0.0 END) AS available_share
FROM cal GROUP BY ALL
