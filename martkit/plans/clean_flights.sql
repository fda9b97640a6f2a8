-- Cleaned flights: code renamed, text and cause delays filled, date from the non-null parts.
SELECT year,
       month,
       day,
       day_of_week,
       airline AS id_airline,
       flight_number,
       coalesce(tail_number, 'UNKNOWN') AS tail_number,
       origin_airport,
       destination_airport,
       scheduled_departure,
       departure_time,
       departure_delay,
       taxi_out,
       wheels_off,
       scheduled_time,
       elapsed_time,
       air_time,
       distance,
       wheels_on,
       taxi_in,
       scheduled_arrival,
       arrival_time,
       arrival_delay,
       diverted,
       cancelled,
       coalesce(cancellation_reason, 'No Cancellation') AS cancellation_reason,
       coalesce(air_system_delay, 0) AS air_system_delay,
       coalesce(security_delay, 0) AS security_delay,
       coalesce(airline_delay, 0) AS airline_delay,
       coalesce(late_aircraft_delay, 0) AS late_aircraft_delay,
       coalesce(weather_delay, 0) AS weather_delay,
       CASE WHEN year IS NOT NULL THEN TRY_CAST(concat_ws('-', year, coalesce(month, day, 1), CASE WHEN month IS NOT NULL AND day IS NOT NULL THEN day ELSE 1 END) AS DATE) END AS date
FROM flights
