-- Codes that a lookup list holds more than once, and the flight rows each would add.
WITH lists AS (
    SELECT 'airline' AS role, IATA_CODE AS iata_code, AIRLINE AS name FROM landed_airlines
    UNION ALL SELECT 'origin_airport', IATA_CODE, AIRPORT FROM landed_airports
    UNION ALL SELECT 'destination_airport', IATA_CODE, AIRPORT FROM landed_airports
), repeated AS (
    SELECT role, iata_code, count(*) AS list_rows, count(DISTINCT name) AS distinct_names
    FROM lists WHERE iata_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), used AS (
    SELECT 'airline' AS role, airline AS code, count(*) AS n FROM flights GROUP BY ALL
    UNION ALL SELECT 'origin_airport', origin_airport, count(*) FROM flights GROUP BY ALL
    UNION ALL SELECT 'destination_airport', destination_airport, count(*) FROM flights GROUP BY ALL
)
SELECT r.role, r.iata_code, r.list_rows, r.distinct_names, coalesce(u.n, 0) AS flight_rows,
       coalesce(u.n, 0) * (r.list_rows - 1) AS extra_rows
FROM repeated r LEFT JOIN used u ON u.role = r.role AND u.code = r.iata_code
