-- Dimension members that read the same once outer white space and the normal form are settled.
WITH members AS (
  SELECT row_number() OVER (ORDER BY city NULLS LAST, neighbourhood NULLS LAST, neighbourhood_group NULLS LAST) AS neighbourhood_id, *
  FROM (SELECT DISTINCT city, neighbourhood, neighbourhood_group FROM listings)
), cleaned AS (
  SELECT neighbourhood_id, city,
         nfc_normalize(regexp_replace(neighbourhood, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS clean_name,
         nfc_normalize(regexp_replace(neighbourhood_group, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS clean_group
  FROM members
)
SELECT neighbourhood_id, min(neighbourhood_id) OVER (PARTITION BY city, clean_name, clean_group) AS main_id, clean_name
FROM cleaned
