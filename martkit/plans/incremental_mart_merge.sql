-- The origin delay mart over flight rows only, as left by merging every daily batch.
SELECT a.airline, p.airport,
       CAST(sum(coalesce(f.air_system_delay, 0)) AS BIGINT) AS total_air_system_delay,
       CAST(sum(coalesce(f.security_delay, 0)) AS BIGINT) AS total_security_delay,
       CAST(sum(coalesce(f.airline_delay, 0)) AS BIGINT) AS total_airline_delay,
       CAST(sum(coalesce(f.late_aircraft_delay, 0)) AS BIGINT) AS total_late_aircraft_delay,
       CAST(sum(coalesce(f.weather_delay, 0)) AS BIGINT) AS total_weather_delay
FROM flights f LEFT JOIN airlines a ON f.airline = a.iata_code LEFT JOIN airports p ON f.origin_airport = p.iata_code
GROUP BY a.airline, p.airport
