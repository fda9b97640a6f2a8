-- Airports ranked by movements (departures plus arrivals), with names where known.
WITH m AS (SELECT code AS airport_code, count(*) AS movements FROM (
             SELECT origin_airport AS code FROM flights UNION ALL SELECT destination_airport FROM flights) e
           WHERE code IS NOT NULL GROUP BY code)
SELECT m.airport_code, p.airport, m.movements, CAST(rank() OVER (ORDER BY m.movements DESC) AS INT) AS rank
FROM m LEFT JOIN airports p ON m.airport_code = p.iata_code
