-- Flights and arrival delay minutes rolled up: (carrier, month, origin), (carrier, month), carrier, total.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fd FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
SELECT airline, m AS month, origin_airport, CAST(3 - GROUPING(airline) - GROUPING(m) - GROUPING(origin_airport) AS INT) AS level,
       count(*) AS flights, CAST(coalesce(sum(arrival_delay), 0) AS BIGINT) AS total_arrival_delay
FROM (SELECT *, CAST(month(fd) AS INT) AS m FROM d WHERE fd IS NOT NULL) x
GROUP BY ROLLUP (airline, m, origin_airport)
