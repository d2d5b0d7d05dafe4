-- Listings with negative scores and no positive one.
SELECT listing_id, CAST(count(*) FILTER (WHERE sentiment <= -0.05) AS BIGINT) AS sentiment_negative
FROM review_scores
WHERE listing_id IS NOT NULL AND sentiment IS NOT NULL
GROUP BY listing_id
HAVING count(*) FILTER (WHERE sentiment >= 0.05) = 0 AND count(*) FILTER (WHERE sentiment <= -0.05) > 0
