-- Flights whose distance and air time imply more than 700 mph, or whose air time is not positive.
SELECT year, month, day, airline, flight_number, origin_airport, destination_airport, distance, air_time,
       CASE WHEN air_time > 0 THEN distance * 60.0 / air_time END::DOUBLE AS speed_mph
FROM flights
WHERE distance IS NOT NULL AND air_time IS NOT NULL AND (air_time <= 0 OR distance * 60.0 / air_time > 700)
