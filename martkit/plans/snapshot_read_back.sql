-- The fact as read back from a default-settings CSV snapshot: text trimmed, empty text NULL.
SELECT flight_number, nullif(trim(tail_number), '') AS tail_number, date, day_of_week, nullif(trim(airline), '') AS airline, nullif(trim(origin_airport), '') AS origin_airport, nullif(trim(destination_airport), '') AS destination_airport, distance, scheduled_departure, departure_time, wheels_off, scheduled_time, air_time, wheels_on, scheduled_arrival, arrival_time, diverted, cancelled, nullif(trim(cancellation_reason), '') AS cancellation_reason, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM fact
