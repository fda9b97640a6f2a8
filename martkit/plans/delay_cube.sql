-- Flights, weather and arrival delay minutes for every carrier and origin state, with subtotals.
SELECT f.airline, p.state, GROUPING(f.airline) = 1 AS airline_all, GROUPING(p.state) = 1 AS state_all,
       count(*) AS flights, CAST(coalesce(sum(f.weather_delay), 0) AS BIGINT) AS total_weather_delay,
       CAST(coalesce(sum(f.arrival_delay), 0) AS BIGINT) AS total_arrival_delay
FROM flights f LEFT JOIN airports p ON f.origin_airport = p.iata_code
GROUP BY CUBE (f.airline, p.state)
