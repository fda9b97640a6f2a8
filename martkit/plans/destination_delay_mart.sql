-- Delay totals per carrier name and destination airport name over the fact.
SELECT f.airline, p.airport,
       CAST(sum(f.air_system_delay) AS BIGINT) AS total_air_system_delay,
       CAST(sum(f.security_delay) AS BIGINT) AS total_security_delay,
       CAST(sum(f.airline_delay) AS BIGINT) AS total_airline_delay,
       CAST(sum(f.late_aircraft_delay) AS BIGINT) AS total_late_aircraft_delay,
       CAST(sum(f.weather_delay) AS BIGINT) AS total_weather_delay
FROM fact f LEFT JOIN airports p ON f.destination_airport = p.iata_code
GROUP BY f.airline, p.airport
