-- Each delay total over the fact and over both marts.
WITH o AS (SELECT * FROM fact f LEFT JOIN (SELECT iata_code, airport FROM airports) p ON f.origin_airport = p.iata_code),
     d AS (SELECT * FROM fact f LEFT JOIN (SELECT iata_code, airport FROM airports) p ON f.destination_airport = p.iata_code),
     t AS (SELECT 'air_system_delay' AS measure, (SELECT sum(air_system_delay) FROM fact) AS f, (SELECT sum(air_system_delay) FROM o) AS a, (SELECT sum(air_system_delay) FROM d) AS b
           UNION ALL SELECT 'security_delay', (SELECT sum(security_delay) FROM fact), (SELECT sum(security_delay) FROM o), (SELECT sum(security_delay) FROM d)
           UNION ALL SELECT 'airline_delay', (SELECT sum(airline_delay) FROM fact), (SELECT sum(airline_delay) FROM o), (SELECT sum(airline_delay) FROM d)
           UNION ALL SELECT 'late_aircraft_delay', (SELECT sum(late_aircraft_delay) FROM fact), (SELECT sum(late_aircraft_delay) FROM o), (SELECT sum(late_aircraft_delay) FROM d)
           UNION ALL SELECT 'weather_delay', (SELECT sum(weather_delay) FROM fact), (SELECT sum(weather_delay) FROM o), (SELECT sum(weather_delay) FROM d))
SELECT measure, CAST(coalesce(f, 0) AS BIGINT) AS fact_total, CAST(coalesce(a, 0) AS BIGINT) AS origin_total,
       CAST(coalesce(b, 0) AS BIGINT) AS destination_total, coalesce(f, 0) = coalesce(a, 0) AND coalesce(f, 0) = coalesce(b, 0) AS matches
FROM t
