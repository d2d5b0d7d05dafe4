-- Positive and negative score counts per listing with at least one non-neutral score.
SELECT listing_id,
       CAST(count(*) FILTER (WHERE sentiment >= 0.05) AS BIGINT) AS sentiment_positive,
       CAST(count(*) FILTER (WHERE sentiment <= -0.05) AS BIGINT) AS sentiment_negative
FROM review_scores
WHERE listing_id IS NOT NULL AND sentiment IS NOT NULL
  AND (sentiment >= 0.05 OR sentiment <= -0.05)
GROUP BY listing_id
