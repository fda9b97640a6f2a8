-- The ten routes with the worst mean arrival delay among routes with 50 or more completed flights.
WITH r AS (SELECT origin_airport, destination_airport, count(*) AS completed, avg(arrival_delay) AS mean_arrival_delay
           FROM flights WHERE coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE)
           GROUP BY origin_airport, destination_airport HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY mean_arrival_delay DESC, origin_airport, destination_airport) AS INT) AS rank,
       origin_airport, destination_airport, completed, mean_arrival_delay
FROM r ORDER BY rank LIMIT 10
