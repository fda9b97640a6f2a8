-- Flights, completion, mean arrival delay and cause minutes per origin state.
WITH c AS (SELECT f.*, p.state, coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) AS done
           FROM flights f LEFT JOIN airports p ON f.origin_airport = p.iata_code)
SELECT state, count(*) AS flights, count(*) FILTER (WHERE done) AS completed,
       avg(arrival_delay) FILTER (WHERE done) AS mean_arrival_delay,
       CAST(coalesce(sum(coalesce(air_system_delay, 0) + coalesce(security_delay, 0) + coalesce(airline_delay, 0)
            + coalesce(late_aircraft_delay, 0) + coalesce(weather_delay, 0)), 0) AS BIGINT) AS total_cause_minutes
FROM c GROUP BY state
