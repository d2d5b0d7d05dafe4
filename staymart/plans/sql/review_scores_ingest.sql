-- Delivered score rows with a score in [-1, 1], index column dropped.
SELECT listing_id, sentiment FROM review_scores WHERE sentiment BETWEEN -1 AND 1
