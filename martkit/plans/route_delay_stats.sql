-- Per directed route: flights, completed flights, mean delays and reported distances.
WITH c AS (SELECT *, coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) AS done FROM flights)
SELECT origin_airport, destination_airport, count(*) AS flights, count(*) FILTER (WHERE done) AS completed,
       avg(arrival_delay) FILTER (WHERE done) AS mean_arrival_delay,
       avg(departure_delay) FILTER (WHERE cancelled = 0) AS mean_departure_delay,
       min(distance) AS min_distance, max(distance) AS max_distance
FROM c GROUP BY origin_airport, destination_airport
