-- The ten hosts with most current listings per city, ties to the smaller host id.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT city, CAST(rank AS INT) AS rank, host_id, listings FROM (
  SELECT city, host_id, listings,
         row_number() OVER (PARTITION BY city ORDER BY listings DESC, host_id) AS rank
  FROM (SELECT city, host_id, count(*) AS listings FROM cur GROUP BY city, host_id))
WHERE rank <= 10
