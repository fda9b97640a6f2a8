-- Per aircraft and day: legs, late legs and the longest run of consecutive late legs.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND tail_number IS NOT NULL AND cancelled = 0),
     o AS (SELECT tail_number, flight_date, coalesce(arrival_delay >= 15, FALSE) AS late,
                  sum(CASE WHEN coalesce(arrival_delay >= 15, FALSE) THEN 0 ELSE 1 END)
                      OVER (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure NULLS FIRST, origin_airport NULLS FIRST, destination_airport NULLS FIRST, flight_number NULLS FIRST, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, day_of_week NULLS FIRST, airline NULLS FIRST, tail_number NULLS FIRST, departure_time NULLS FIRST, departure_delay NULLS FIRST, taxi_out NULLS FIRST, wheels_off NULLS FIRST, scheduled_time NULLS FIRST, elapsed_time NULLS FIRST, air_time NULLS FIRST, distance NULLS FIRST, wheels_on NULLS FIRST, taxi_in NULLS FIRST, scheduled_arrival NULLS FIRST, arrival_time NULLS FIRST, arrival_delay NULLS FIRST, diverted NULLS FIRST, cancelled NULLS FIRST, cancellation_reason NULLS FIRST, air_system_delay NULLS FIRST, security_delay NULLS FIRST, airline_delay NULLS FIRST, late_aircraft_delay NULLS FIRST, weather_delay NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
           FROM d WHERE flight_date IS NOT NULL),
     r AS (SELECT tail_number, flight_date, run, count(*) AS n, count(*) FILTER (WHERE late) AS l FROM o GROUP BY ALL)
SELECT tail_number, flight_date, CAST(sum(n) AS INT) AS legs, CAST(sum(l) AS INT) AS late_legs,
       CAST(max(l) AS INT) AS longest_late_chain
FROM r GROUP BY tail_number, flight_date
