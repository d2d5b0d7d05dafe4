-- Hosts whose current listings lie in at least two cities.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT host_id, count(*) AS listings, count(DISTINCT city) AS cities,
       list_sort(list_distinct(list(city))) AS city_list
FROM cur GROUP BY host_id HAVING count(DISTINCT city) >= 2
