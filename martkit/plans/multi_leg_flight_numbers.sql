-- Per carrier: daily flight numbers, those flown from two or more origins, and the most origins of one.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fd FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
     p AS (SELECT airline, flight_number, fd, count(DISTINCT origin_airport) AS o FROM d WHERE fd IS NOT NULL
           GROUP BY airline, flight_number, fd)
SELECT airline, count(*) AS numbered_flights, count(*) FILTER (WHERE o >= 2) AS multi_leg, CAST(max(o) AS INT) AS max_origins
FROM p GROUP BY airline
