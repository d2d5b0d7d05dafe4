-- Calendar listing ids unknown to the listings feed, with row count and date span.
SELECT listing_id, min(city) AS city, count(*) AS calendar_rows, min(date) AS first_date, max(date) AS last_date
FROM calendar WHERE listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
GROUP BY listing_id
