-- Listing ids and scores of every delivered score row.
SELECT listing_id, sentiment FROM review_scores
