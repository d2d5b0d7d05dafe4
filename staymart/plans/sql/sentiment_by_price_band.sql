-- Scored reviews and mean score per price band and room type of the current listing.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT CASE WHEN l.price BETWEEN 0 AND 50 THEN 1 WHEN l.price BETWEEN 51 AND 70 THEN 2
            WHEN l.price BETWEEN 71 AND 100 THEN 3 WHEN l.price BETWEEN 101 AND 150 THEN 4
            WHEN l.price BETWEEN 151 AND 2147483647 THEN 5 END AS price_range_id,
       l.room_type, count(*) AS reviews, avg(s.sentiment) AS avg_sentiment
FROM review_scores s JOIN cur l ON s.listing_id = l.id
GROUP BY ALL
