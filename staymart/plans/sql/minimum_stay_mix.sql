-- Share of current listings per minimum-stay class per city.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1), c AS (
  SELECT city, CASE WHEN minimum_nights <= 6 THEN 'short' WHEN minimum_nights <= 29 THEN 'week'
                    WHEN minimum_nights <= 364 THEN 'month' ELSE 'year' END AS stay_class
  FROM cur)
SELECT city, stay_class, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM c GROUP BY city, stay_class
