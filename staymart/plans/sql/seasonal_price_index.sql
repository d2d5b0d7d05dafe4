-- Monthly mean positive price per city relative to the city's overall mean.
WITH cal AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC) AS rn FROM calendar) WHERE rn = 1), p AS (SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) AS p FROM cal WHERE TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(12,2)) > 0),
m AS (SELECT city, month, sum(p) AS s, count(*) AS n FROM p GROUP BY city, month)
SELECT city, month, CAST(s / n AS DOUBLE) AS avg_price,
       CAST((s / n) / (sum(s) OVER (PARTITION BY city) / sum(n) OVER (PARTITION BY city)) AS DOUBLE) AS index
FROM m
