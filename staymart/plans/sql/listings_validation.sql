-- Every listings row with the first rule it fails, NULL when accepted.
SELECT id, last_scraped, city,
       CASE WHEN price < 0 THEN 'price'
            WHEN availability_365 < 0 OR availability_365 > 365 THEN 'availability'
            WHEN (latitude = 0 AND longitude = 0) OR latitude < -90 OR latitude > 90
                 OR longitude < -180 OR longitude > 180 THEN 'position'
            WHEN room_type IS NULL THEN 'room_type' END AS reason
FROM listings
