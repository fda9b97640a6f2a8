-- Flights whose date parts are missing or form no real calendar date, with the reason.
SELECT year, month, day, day_of_week, airline, flight_number, tail_number, origin_airport, destination_airport, scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off, scheduled_time, elapsed_time, air_time, distance, wheels_on, taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay,
       CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_part' ELSE 'impossible_date' END AS reason
FROM flights
WHERE year IS NULL OR month IS NULL OR day IS NULL
   OR TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL
