-- Current listings priced beyond three interquartile ranges outside their group's quartiles.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS rn FROM listings) WHERE rn = 1), p AS (SELECT id, city, room_type, price FROM cur WHERE price > 0),
q AS (SELECT city, room_type,
             quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
      FROM p GROUP BY city, room_type)
SELECT p.id, p.city, p.room_type, p.price, q.q1, q.q3
FROM p JOIN q ON p.city = q.city AND p.room_type IS NOT DISTINCT FROM q.room_type
WHERE CAST(p.price AS DOUBLE) < q.q1 - 3 * (q.q3 - q.q1) OR CAST(p.price AS DOUBLE) > q.q3 + 3 * (q.q3 - q.q1)
