-- Versions of each flight's record: one row whenever a load changes any figure.
WITH loaded AS (
    SELECT * FROM daily_flights
    QUALIFY row_number() OVER (PARTITION BY flight_id, load_date ORDER BY report_id DESC) = 1
), marked AS (
    SELECT *, {'a': year, 'b': month, 'c': day, 'd': day_of_week, 'e': airline, 'f': flight_number, 'g': tail_number,
               'h': origin_airport, 'i': destination_airport, 'j': scheduled_departure, 'k': departure_time,
               'l': departure_delay, 'm': taxi_out, 'n': wheels_off, 'o': scheduled_time, 'p': elapsed_time,
               'q': air_time, 'r': distance, 's': wheels_on, 't': taxi_in, 'u': scheduled_arrival, 'v': arrival_time,
               'w': arrival_delay, 'x': diverted, 'y': cancelled, 'z': cancellation_reason, 'za': air_system_delay,
               'zb': security_delay, 'zc': airline_delay, 'zd': late_aircraft_delay, 'ze': weather_delay} AS record
    FROM loaded
), changed AS (
    SELECT * FROM marked
    QUALIFY lag(record) OVER (PARTITION BY flight_id ORDER BY load_date) IS DISTINCT FROM record
)
SELECT flight_id, CAST(row_number() OVER w AS INTEGER) AS version, load_date AS valid_from,
       lead(load_date) OVER w AS valid_to, year, month, day, day_of_week, airline, flight_number, tail_number,
       origin_airport, destination_airport, scheduled_departure, departure_time, departure_delay, taxi_out, wheels_off,
       scheduled_time, elapsed_time, air_time, distance, wheels_on, taxi_in, scheduled_arrival, arrival_time,
       arrival_delay, diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay,
       late_aircraft_delay, weather_delay
FROM changed WINDOW w AS (PARTITION BY flight_id ORDER BY load_date)
