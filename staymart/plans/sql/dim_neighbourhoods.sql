-- Distinct (city, neighbourhood, group) members keyed densely across cities.
SELECT row_number() OVER (ORDER BY city NULLS LAST, neighbourhood NULLS LAST, neighbourhood_group NULLS LAST) AS neighbourhood_id,
       neighbourhood, neighbourhood_group, city
FROM (SELECT DISTINCT neighbourhood, neighbourhood_group, city FROM listings)
