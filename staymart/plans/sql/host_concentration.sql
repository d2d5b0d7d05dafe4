-- Listings, hosts, multi-listing share and Herfindahl index per city.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT city, CAST(sum(n) AS BIGINT) AS listings, count(*) AS hosts,
       sum(CASE WHEN n >= 2 THEN n ELSE 0 END) / sum(n) AS multi_listing_share,
       sum(CAST(n AS DOUBLE) * n) / (CAST(sum(n) AS DOUBLE) * sum(n)) AS hhi
FROM (SELECT city, host_id, count(*) AS n FROM cur GROUP BY city, host_id)
GROUP BY city
