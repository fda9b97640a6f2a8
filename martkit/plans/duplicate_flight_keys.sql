-- Natural keys held by more than one flights row, with distinct whole rows among them.
SELECT year, month, day, airline, flight_number, origin_airport, CAST(sum(c) AS BIGINT) AS flight_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS c FROM flights GROUP BY ALL) r
GROUP BY year, month, day, airline, flight_number, origin_airport HAVING sum(c) > 1
