-- Flight codes matching no known carrier (airline) or airport (origin, destination), with row counts.
SELECT 'airline' AS column_name, airline AS code, count(*) AS flight_rows FROM flights
WHERE airline IS NOT NULL AND airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL) GROUP BY airline
UNION ALL
SELECT 'origin_airport', origin_airport, count(*) FROM flights
WHERE origin_airport IS NOT NULL AND origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) GROUP BY origin_airport
UNION ALL
SELECT 'destination_airport', destination_airport, count(*) FROM flights
WHERE destination_airport IS NOT NULL AND destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL) GROUP BY destination_airport
