-- The denormalised flight fact: cleaned flights fully outer-joined to the carrier list.
-- Date parts: the non-null parts joined with '-' and read as a date, so a missing month
-- or day falls back to the first of the month / January ('2024-7' is 1 July).
SELECT f.flight_number, CASE WHEN f.__row THEN coalesce(f.tail_number, 'UNKNOWN') END AS tail_number,
       CASE WHEN f.year IS NOT NULL THEN TRY_CAST(concat_ws('-', f.year, coalesce(f.month, f.day, 1),
            CASE WHEN f.month IS NOT NULL AND f.day IS NOT NULL THEN f.day ELSE 1 END) AS DATE) END AS date,
       f.day_of_week, a.airline, f.origin_airport, f.destination_airport, f.distance,
       f.scheduled_departure, f.departure_time, f.wheels_off, f.scheduled_time, f.air_time, f.wheels_on,
       f.scheduled_arrival, f.arrival_time, f.diverted, f.cancelled,
       CASE WHEN f.__row THEN coalesce(f.cancellation_reason, 'No Cancellation') END AS cancellation_reason,
       CASE WHEN f.__row THEN coalesce(f.air_system_delay, 0) END AS air_system_delay,
       CASE WHEN f.__row THEN coalesce(f.security_delay, 0) END AS security_delay,
       CASE WHEN f.__row THEN coalesce(f.airline_delay, 0) END AS airline_delay,
       CASE WHEN f.__row THEN coalesce(f.late_aircraft_delay, 0) END AS late_aircraft_delay,
       CASE WHEN f.__row THEN coalesce(f.weather_delay, 0) END AS weather_delay
FROM airlines a
FULL JOIN (SELECT *, TRUE AS __row FROM flights) f ON a.iata_code = f.airline
