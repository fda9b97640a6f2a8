-- Delay totals per carrier code and origin airport code, with the carrier and airport names.
WITH c AS (SELECT airline AS airline_code, origin_airport, count(*) AS flights,
                  CAST(sum(coalesce(air_system_delay, 0)) AS BIGINT) AS total_air_system_delay,
                  CAST(sum(coalesce(security_delay, 0)) AS BIGINT) AS total_security_delay,
                  CAST(sum(coalesce(airline_delay, 0)) AS BIGINT) AS total_airline_delay,
                  CAST(sum(coalesce(late_aircraft_delay, 0)) AS BIGINT) AS total_late_aircraft_delay,
                  CAST(sum(coalesce(weather_delay, 0)) AS BIGINT) AS total_weather_delay
           FROM flights GROUP BY airline, origin_airport)
SELECT c.airline_code, a.airline, c.origin_airport, p.airport, c.flights, c.total_air_system_delay,
       c.total_security_delay, c.total_airline_delay, c.total_late_aircraft_delay, c.total_weather_delay
FROM c LEFT JOIN airlines a ON c.airline_code = a.iata_code LEFT JOIN airports p ON c.origin_airport = p.iata_code
