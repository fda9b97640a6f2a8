-- The twenty busiest directed routes by flight count.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin_airport, destination_airport) AS INT) AS rank,
       origin_airport, destination_airport, count(*) AS est_flights
FROM flights GROUP BY origin_airport, destination_airport ORDER BY rank LIMIT 20
