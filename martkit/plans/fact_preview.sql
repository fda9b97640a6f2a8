-- The first twenty fact rows ordered by every column, NULLs first.
SELECT * FROM fact ORDER BY flight_number NULLS FIRST, tail_number NULLS FIRST, date NULLS FIRST, day_of_week NULLS FIRST, airline NULLS FIRST, origin_airport NULLS FIRST, destination_airport NULLS FIRST, distance NULLS FIRST, scheduled_departure NULLS FIRST, departure_time NULLS FIRST, wheels_off NULLS FIRST, scheduled_time NULLS FIRST, air_time NULLS FIRST, wheels_on NULLS FIRST, scheduled_arrival NULLS FIRST, arrival_time NULLS FIRST, diverted NULLS FIRST, cancelled NULLS FIRST, cancellation_reason NULLS FIRST, air_system_delay NULLS FIRST, security_delay NULLS FIRST, airline_delay NULLS FIRST, late_aircraft_delay NULLS FIRST, weather_delay NULLS FIRST LIMIT 20
