-- Mean taxi-out at each origin and taxi-in at each destination airport.
WITH e AS (SELECT origin_airport AS code, taxi_out AS t_out, NULL::INT AS t_in FROM flights
           UNION ALL SELECT destination_airport, NULL, taxi_in FROM flights)
SELECT code AS airport_code, count(t_out) AS taxi_out_count, avg(t_out) AS mean_taxi_out,
       count(t_in) AS taxi_in_count, avg(t_in) AS mean_taxi_in
FROM e WHERE code IS NOT NULL GROUP BY code
