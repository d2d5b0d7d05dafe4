-- Neighbourhoods ranked within their city by median positive current price.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT city, neighbourhood, listings, median_price,
       CAST(dense_rank() OVER (PARTITION BY city ORDER BY median_price DESC) AS INT) AS price_rank
FROM (SELECT city, neighbourhood, count(*) AS listings,
             quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price
      FROM cur WHERE price > 0 GROUP BY city, neighbourhood)
