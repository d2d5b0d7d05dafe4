-- Neighbourhood names found in at least two cities.
SELECT neighbourhood, count(*) AS cities, list_sort(list(city)) AS city_list
FROM (SELECT DISTINCT neighbourhood, city FROM listings)
GROUP BY neighbourhood HAVING count(*) >= 2
