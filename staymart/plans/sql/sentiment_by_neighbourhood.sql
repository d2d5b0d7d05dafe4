-- Positive and negative review counts and positive share per current neighbourhood.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1),
s AS (SELECT listing_id, count(*) FILTER (WHERE sentiment >= 0.05) AS pos, count(*) FILTER (WHERE sentiment <= -0.05) AS neg
      FROM review_scores WHERE listing_id IS NOT NULL AND sentiment IS NOT NULL GROUP BY listing_id HAVING pos + neg > 0)
SELECT l.city, l.neighbourhood, CAST(sum(s.pos) AS BIGINT) AS positive, CAST(sum(s.neg) AS BIGINT) AS negative,
       sum(s.pos) / (sum(s.pos) + sum(s.neg)) AS positive_share
FROM s JOIN cur l ON s.listing_id = l.id GROUP BY l.city, l.neighbourhood
