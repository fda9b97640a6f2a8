-- Per carrier: legs after a late-arriving leg of the same rotation, and how many depart late.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND tail_number IS NOT NULL AND cancelled = 0),
     o AS (SELECT *, lag(arrival_delay) OVER (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure NULLS FIRST, origin_airport NULLS FIRST, destination_airport NULLS FIRST, flight_number NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, day_of_week NULLS FIRST, airline NULLS FIRST, tail_number NULLS FIRST, departure_time NULLS FIRST, departure_delay NULLS FIRST, taxi_out NULLS FIRST, wheels_off NULLS FIRST, scheduled_time NULLS FIRST, elapsed_time NULLS FIRST, air_time NULLS FIRST, distance NULLS FIRST, wheels_on NULLS FIRST, taxi_in NULLS FIRST, scheduled_arrival NULLS FIRST, arrival_time NULLS FIRST, arrival_delay NULLS FIRST, diverted NULLS FIRST, cancelled NULLS FIRST, cancellation_reason NULLS FIRST, air_system_delay NULLS FIRST, security_delay NULLS FIRST, airline_delay NULLS FIRST, late_aircraft_delay NULLS FIRST, weather_delay NULLS FIRST) AS pad
           FROM d WHERE flight_date IS NOT NULL)
SELECT airline, count(*) AS legs_after_late, count(*) FILTER (WHERE departure_delay >= 15) AS late_departures,
       count(*) FILTER (WHERE late_aircraft_delay > 0) AS late_aircraft_coded,
       (count(*) FILTER (WHERE departure_delay >= 15))::DOUBLE / count(*) AS propagation_rate
FROM o WHERE pad >= 15 GROUP BY airline
