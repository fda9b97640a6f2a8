-- Departures, cancellations and mean departure delay per origin airport and real flight date.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)
SELECT origin_airport, flight_date, count(*) AS departures, count(*) FILTER (WHERE cancelled = 1) AS cancellations,
       avg(departure_delay) FILTER (WHERE cancelled = 0) AS mean_departure_delay
FROM d WHERE flight_date IS NOT NULL GROUP BY origin_airport, flight_date
