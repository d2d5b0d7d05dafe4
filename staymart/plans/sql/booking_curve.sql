WITH scrapes AS (SELECT DISTINCT listing_id, date, scraped_at, available, city FROM calendar),
pairs AS (SELECT *, lead(available) OVER w AS later, lead(scraped_at) OVER w AS later_at FROM scrapes
          WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at)),
free AS (SELECT city, ((date - scraped_at::DATE) // 7)::INT AS lead_weeks, later = 'f' AS booked, later_at::DATE - scraped_at::DATE AS days
         FROM pairs WHERE available = 't' AND later_at IS NOT NULL AND date >= scraped_at::DATE)
SELECT city, lead_weeks, count(*) AS free_nights, count(*) FILTER (booked) AS booked_nights, sum(days)::BIGINT AS observed_days,
       count(*) FILTER (booked) / nullif(sum(days), 0) AS daily_rate
FROM free GROUP BY 1, 2
