-- The date dimension with text date and weekday and the ISO week as week_of_month.
SELECT row_number() OVER (ORDER BY date) AS date_id, strftime(date, '%Y-%m-%d') AS date,
       CAST(dayofweek(date) + 1 AS VARCHAR) AS day_of_week,
       CAST(weekofyear(date) AS INT) AS week_of_month,
       CAST(month(date) AS INT) AS month,
       CAST(quarter(date) AS INT) AS quarter,
       CAST(year(date) AS INT) AS year
FROM (SELECT DISTINCT date FROM calendar WHERE date IS NOT NULL)
