WITH current AS (SELECT id, any_value(host_id) AS host_id, any_value(city) AS city FROM listings l
                 WHERE last_scraped = (SELECT max(last_scraped) FROM listings x WHERE x.id = l.id) GROUP BY id),
profile AS (SELECT DISTINCT host_id, host_since, superhost FROM hosts h
            WHERE assessed_on = (SELECT max(assessed_on) FROM hosts x WHERE x.host_id = h.host_id)),
newest AS (SELECT DISTINCT listing_id, date, available FROM
           (SELECT *, rank() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS r FROM calendar) WHERE r = 1),
nights AS (SELECT listing_id, count(*) AS days, count(*) FILTER (available = 'f') AS booked FROM newest GROUP BY 1),
polarity AS (SELECT listing_id, count(*) FILTER (sentiment >= 0.05) AS positive, count(*) FILTER (sentiment <= -0.05) AS negative
             FROM review_scores GROUP BY 1),
grouped AS (
  SELECT city, year(host_since)::INT AS joined_year, superhost, count(DISTINCT c.host_id) AS hosts, count(*) AS listings,
         coalesce(sum(days), 0)::BIGINT AS days, coalesce(sum(booked), 0)::BIGINT AS booked_days,
         coalesce(sum(positive), 0)::BIGINT AS positive, coalesce(sum(negative), 0)::BIGINT AS negative
  FROM current c LEFT JOIN profile p ON p.host_id = c.host_id LEFT JOIN nights n ON n.listing_id = c.id
  LEFT JOIN polarity s ON s.listing_id = c.id GROUP BY ALL)
SELECT city, joined_year, superhost, hosts, listings, days, booked_days, booked_days / nullif(days, 0) AS occupancy,
       positive, negative, positive / nullif(positive + negative, 0) AS positive_share
FROM grouped
