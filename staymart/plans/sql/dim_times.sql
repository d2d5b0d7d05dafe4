-- Distinct calendar dates with their parts, keyed densely by date.
SELECT row_number() OVER (ORDER BY date) AS date_id, date,
       CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
       CAST(weekofyear(date) AS INT) AS week,
       CAST(month(date) AS INT) AS month,
       CAST(quarter(date) AS INT) AS quarter,
       CAST(year(date) AS INT) AS year
FROM (SELECT DISTINCT date FROM calendar WHERE date IS NOT NULL)
