-- Score count, mean, minimum and maximum per listing.
SELECT listing_id, count(*) AS reviews, avg(sentiment) AS avg_sentiment,
       min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment
FROM review_scores
WHERE listing_id IS NOT NULL
GROUP BY listing_id
