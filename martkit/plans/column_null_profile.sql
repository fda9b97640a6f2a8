-- Per flights column: rows, NULLs, distinct non-NULL values, smallest and largest value as text.
SELECT 'year' AS column_name, count(*) AS row_count, count(*) - count(year) AS null_count, count(DISTINCT year) AS distinct_count, CAST(min(year) AS VARCHAR) AS min_value, CAST(max(year) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'month' AS column_name, count(*) AS row_count, count(*) - count(month) AS null_count, count(DISTINCT month) AS distinct_count, CAST(min(month) AS VARCHAR) AS min_value, CAST(max(month) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'day' AS column_name, count(*) AS row_count, count(*) - count(day) AS null_count, count(DISTINCT day) AS distinct_count, CAST(min(day) AS VARCHAR) AS min_value, CAST(max(day) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'day_of_week' AS column_name, count(*) AS row_count, count(*) - count(day_of_week) AS null_count, count(DISTINCT day_of_week) AS distinct_count, CAST(min(day_of_week) AS VARCHAR) AS min_value, CAST(max(day_of_week) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'airline' AS column_name, count(*) AS row_count, count(*) - count(airline) AS null_count, count(DISTINCT airline) AS distinct_count, CAST(min(airline) AS VARCHAR) AS min_value, CAST(max(airline) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'flight_number' AS column_name, count(*) AS row_count, count(*) - count(flight_number) AS null_count, count(DISTINCT flight_number) AS distinct_count, CAST(min(flight_number) AS VARCHAR) AS min_value, CAST(max(flight_number) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'tail_number' AS column_name, count(*) AS row_count, count(*) - count(tail_number) AS null_count, count(DISTINCT tail_number) AS distinct_count, CAST(min(tail_number) AS VARCHAR) AS min_value, CAST(max(tail_number) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'origin_airport' AS column_name, count(*) AS row_count, count(*) - count(origin_airport) AS null_count, count(DISTINCT origin_airport) AS distinct_count, CAST(min(origin_airport) AS VARCHAR) AS min_value, CAST(max(origin_airport) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'destination_airport' AS column_name, count(*) AS row_count, count(*) - count(destination_airport) AS null_count, count(DISTINCT destination_airport) AS distinct_count, CAST(min(destination_airport) AS VARCHAR) AS min_value, CAST(max(destination_airport) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'scheduled_departure' AS column_name, count(*) AS row_count, count(*) - count(scheduled_departure) AS null_count, count(DISTINCT scheduled_departure) AS distinct_count, CAST(min(scheduled_departure) AS VARCHAR) AS min_value, CAST(max(scheduled_departure) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'departure_time' AS column_name, count(*) AS row_count, count(*) - count(departure_time) AS null_count, count(DISTINCT departure_time) AS distinct_count, CAST(min(departure_time) AS VARCHAR) AS min_value, CAST(max(departure_time) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'departure_delay' AS column_name, count(*) AS row_count, count(*) - count(departure_delay) AS null_count, count(DISTINCT departure_delay) AS distinct_count, CAST(min(departure_delay) AS VARCHAR) AS min_value, CAST(max(departure_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'taxi_out' AS column_name, count(*) AS row_count, count(*) - count(taxi_out) AS null_count, count(DISTINCT taxi_out) AS distinct_count, CAST(min(taxi_out) AS VARCHAR) AS min_value, CAST(max(taxi_out) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'wheels_off' AS column_name, count(*) AS row_count, count(*) - count(wheels_off) AS null_count, count(DISTINCT wheels_off) AS distinct_count, CAST(min(wheels_off) AS VARCHAR) AS min_value, CAST(max(wheels_off) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'scheduled_time' AS column_name, count(*) AS row_count, count(*) - count(scheduled_time) AS null_count, count(DISTINCT scheduled_time) AS distinct_count, CAST(min(scheduled_time) AS VARCHAR) AS min_value, CAST(max(scheduled_time) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'elapsed_time' AS column_name, count(*) AS row_count, count(*) - count(elapsed_time) AS null_count, count(DISTINCT elapsed_time) AS distinct_count, CAST(min(elapsed_time) AS VARCHAR) AS min_value, CAST(max(elapsed_time) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'air_time' AS column_name, count(*) AS row_count, count(*) - count(air_time) AS null_count, count(DISTINCT air_time) AS distinct_count, CAST(min(air_time) AS VARCHAR) AS min_value, CAST(max(air_time) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'distance' AS column_name, count(*) AS row_count, count(*) - count(distance) AS null_count, count(DISTINCT distance) AS distinct_count, CAST(min(distance) AS VARCHAR) AS min_value, CAST(max(distance) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'wheels_on' AS column_name, count(*) AS row_count, count(*) - count(wheels_on) AS null_count, count(DISTINCT wheels_on) AS distinct_count, CAST(min(wheels_on) AS VARCHAR) AS min_value, CAST(max(wheels_on) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'taxi_in' AS column_name, count(*) AS row_count, count(*) - count(taxi_in) AS null_count, count(DISTINCT taxi_in) AS distinct_count, CAST(min(taxi_in) AS VARCHAR) AS min_value, CAST(max(taxi_in) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'scheduled_arrival' AS column_name, count(*) AS row_count, count(*) - count(scheduled_arrival) AS null_count, count(DISTINCT scheduled_arrival) AS distinct_count, CAST(min(scheduled_arrival) AS VARCHAR) AS min_value, CAST(max(scheduled_arrival) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'arrival_time' AS column_name, count(*) AS row_count, count(*) - count(arrival_time) AS null_count, count(DISTINCT arrival_time) AS distinct_count, CAST(min(arrival_time) AS VARCHAR) AS min_value, CAST(max(arrival_time) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'arrival_delay' AS column_name, count(*) AS row_count, count(*) - count(arrival_delay) AS null_count, count(DISTINCT arrival_delay) AS distinct_count, CAST(min(arrival_delay) AS VARCHAR) AS min_value, CAST(max(arrival_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'diverted' AS column_name, count(*) AS row_count, count(*) - count(diverted) AS null_count, count(DISTINCT diverted) AS distinct_count, CAST(min(diverted) AS VARCHAR) AS min_value, CAST(max(diverted) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'cancelled' AS column_name, count(*) AS row_count, count(*) - count(cancelled) AS null_count, count(DISTINCT cancelled) AS distinct_count, CAST(min(cancelled) AS VARCHAR) AS min_value, CAST(max(cancelled) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'cancellation_reason' AS column_name, count(*) AS row_count, count(*) - count(cancellation_reason) AS null_count, count(DISTINCT cancellation_reason) AS distinct_count, CAST(min(cancellation_reason) AS VARCHAR) AS min_value, CAST(max(cancellation_reason) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'air_system_delay' AS column_name, count(*) AS row_count, count(*) - count(air_system_delay) AS null_count, count(DISTINCT air_system_delay) AS distinct_count, CAST(min(air_system_delay) AS VARCHAR) AS min_value, CAST(max(air_system_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'security_delay' AS column_name, count(*) AS row_count, count(*) - count(security_delay) AS null_count, count(DISTINCT security_delay) AS distinct_count, CAST(min(security_delay) AS VARCHAR) AS min_value, CAST(max(security_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'airline_delay' AS column_name, count(*) AS row_count, count(*) - count(airline_delay) AS null_count, count(DISTINCT airline_delay) AS distinct_count, CAST(min(airline_delay) AS VARCHAR) AS min_value, CAST(max(airline_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'late_aircraft_delay' AS column_name, count(*) AS row_count, count(*) - count(late_aircraft_delay) AS null_count, count(DISTINCT late_aircraft_delay) AS distinct_count, CAST(min(late_aircraft_delay) AS VARCHAR) AS min_value, CAST(max(late_aircraft_delay) AS VARCHAR) AS max_value FROM flights
UNION ALL
SELECT 'weather_delay' AS column_name, count(*) AS row_count, count(*) - count(weather_delay) AS null_count, count(DISTINCT weather_delay) AS distinct_count, CAST(min(weather_delay) AS VARCHAR) AS min_value, CAST(max(weather_delay) AS VARCHAR) AS max_value FROM flights
