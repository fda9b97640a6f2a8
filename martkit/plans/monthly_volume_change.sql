-- Per carrier and calendar month: flights and the change from the preceding calendar month.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fd FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
     m AS (SELECT airline, CAST(year(fd) AS INT) AS year, CAST(month(fd) AS INT) AS month, count(*) AS flights
           FROM d WHERE fd IS NOT NULL GROUP BY ALL)
SELECT a.airline, a.year, a.month, a.flights, b.flights AS previous_flights,
       (a.flights - b.flights)::DOUBLE / b.flights AS change_ratio
FROM m a LEFT JOIN m b ON a.airline IS NOT DISTINCT FROM b.airline AND b.year * 12 + b.month = a.year * 12 + a.month - 1
