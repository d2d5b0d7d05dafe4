-- Per host over current listings: count, cities, entire homes, name on the lowest id.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1)
SELECT host_id, arg_min_null(host_name, id) AS host_name, count(*) AS listings,
       count(DISTINCT city) AS cities,
       CAST(count(*) FILTER (WHERE room_type = 'Entire home/apt') AS BIGINT) AS entire_homes
FROM cur GROUP BY host_id
