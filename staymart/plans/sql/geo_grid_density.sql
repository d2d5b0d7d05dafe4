-- Listings and median positive price per 0.01-degree cell per city.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT city, CAST(floor(latitude * 100.0) AS INT) AS lat_cell, CAST(floor(longitude * 100.0) AS INT) AS lon_cell,
       count(*) AS listings,
       quantile_cont(CASE WHEN price > 0 THEN CAST(price AS DOUBLE) END, 0.5) AS median_price
FROM cur WHERE NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
