-- One version per change of the tracked attributes per listing, with its validity.
WITH r AS (SELECT DISTINCT id, last_scraped, price, availability_365, room_type, name, neighbourhood, host_id FROM listings),
f AS (SELECT *, lag(last_scraped) OVER w IS NULL
              OR lag(price) OVER w IS DISTINCT FROM price
              OR lag(availability_365) OVER w IS DISTINCT FROM availability_365
              OR lag(room_type) OVER w IS DISTINCT FROM room_type
              OR lag(name) OVER w IS DISTINCT FROM name
              OR lag(neighbourhood) OVER w IS DISTINCT FROM neighbourhood
              OR lag(host_id) OVER w IS DISTINCT FROM host_id AS starts
      FROM r WINDOW w AS (PARTITION BY id ORDER BY last_scraped))
SELECT id, last_scraped AS valid_from,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) AS valid_to,
       lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) IS NULL AS is_current,
       price, availability_365, room_type, name, neighbourhood, host_id
FROM f WHERE starts
