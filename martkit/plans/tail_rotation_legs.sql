-- Legs of each aircraft and day, numbered in rotation order and linked to the previous leg.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND tail_number IS NOT NULL AND cancelled = 0),
     o AS (SELECT *, row_number() OVER w AS leg, lag(arrival_delay) OVER w AS pad, lag(arrival_time) OVER w AS pat
           FROM d WHERE flight_date IS NOT NULL
           WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure NULLS FIRST, origin_airport NULLS FIRST, destination_airport NULLS FIRST, flight_number NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, day_of_week NULLS FIRST, airline NULLS FIRST, tail_number NULLS FIRST, departure_time NULLS FIRST, departure_delay NULLS FIRST, taxi_out NULLS FIRST, wheels_off NULLS FIRST, scheduled_time NULLS FIRST, elapsed_time NULLS FIRST, air_time NULLS FIRST, distance NULLS FIRST, wheels_on NULLS FIRST, taxi_in NULLS FIRST, scheduled_arrival NULLS FIRST, arrival_time NULLS FIRST, arrival_delay NULLS FIRST, diverted NULLS FIRST, cancelled NULLS FIRST, cancellation_reason NULLS FIRST, air_system_delay NULLS FIRST, security_delay NULLS FIRST, airline_delay NULLS FIRST, late_aircraft_delay NULLS FIRST, weather_delay NULLS FIRST))
SELECT tail_number, flight_date, CAST(leg AS INT) AS leg_number, airline, flight_number, origin_airport,
       destination_airport, scheduled_departure, pad AS previous_arrival_delay,
       CAST((60 * floor(scheduled_departure / 100) + scheduled_departure % 100) - (60 * floor(pat / 100) + pat % 100) AS INT) AS ground_minutes
FROM o
