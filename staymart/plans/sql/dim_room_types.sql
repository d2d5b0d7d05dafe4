-- Distinct room types keyed densely in binary order, NULL last.
SELECT row_number() OVER (ORDER BY room_type NULLS LAST) AS room_type_id, room_type
FROM (SELECT DISTINCT room_type FROM listings)
