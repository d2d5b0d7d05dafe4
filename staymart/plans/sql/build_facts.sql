-- Listing-days keyed by the four dimensions and aggregated with five measures.
WITH rt AS (
  SELECT room_type, row_number() OVER (ORDER BY room_type NULLS LAST) AS room_type_id
  FROM (SELECT DISTINCT room_type FROM listings)),
nb AS (
  SELECT city, neighbourhood, neighbourhood_group,
         row_number() OVER (ORDER BY city NULLS LAST, neighbourhood NULLS LAST, neighbourhood_group NULLS LAST) AS neighbourhood_id
  FROM (SELECT DISTINCT city, neighbourhood, neighbourhood_group FROM listings)),
tm AS (
  SELECT date, row_number() OVER (ORDER BY date) AS date_id
  FROM (SELECT DISTINCT date FROM calendar WHERE date IS NOT NULL)),
snt AS (
  SELECT listing_id, count(*) FILTER (WHERE sentiment >= 0.05) AS pos, count(*) FILTER (WHERE sentiment <= -0.05) AS neg
  FROM review_scores WHERE listing_id IS NOT NULL AND sentiment IS NOT NULL
  GROUP BY listing_id),
days AS (
  SELECT l.*, c.date, COALESCE(NULLIF(c.cp, 0), l.price) AS eff
  FROM listings l
  LEFT JOIN (SELECT listing_id, date,
                    COALESCE(TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)), 0) AS cp
             FROM calendar) c ON c.listing_id = l.id)
SELECT count(*) AS count,
       avg(d.availability_365) AS availability,
       sum(d.eff) AS price_sum,
       CAST(sum(COALESCE(s.pos, 0)) AS BIGINT) AS positive_review_count,
       CAST(sum(COALESCE(s.neg, 0)) AS BIGINT) AS negative_review_count,
       rt.room_type_id, tm.date_id, nb.neighbourhood_id,
       CASE WHEN d.eff BETWEEN 0 AND 50 THEN 1
            WHEN d.eff BETWEEN 51 AND 70 THEN 2
            WHEN d.eff BETWEEN 71 AND 100 THEN 3
            WHEN d.eff BETWEEN 101 AND 150 THEN 4
            WHEN d.eff BETWEEN 151 AND 2147483647 THEN 5 END AS price_range_id
FROM days d
LEFT JOIN rt ON d.room_type = rt.room_type
LEFT JOIN nb ON d.city = nb.city AND d.neighbourhood = nb.neighbourhood
            AND d.neighbourhood_group IS NOT DISTINCT FROM nb.neighbourhood_group
LEFT JOIN tm ON d.date = tm.date
LEFT JOIN snt s ON s.listing_id = d.id
GROUP BY ALL
