-- Database flights and typed file-landed flights stacked by column name, tagged by source.
SELECT *, 'database' AS source FROM flights
UNION ALL
SELECT CASE WHEN YEAR IS NULL OR YEAR = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(YEAR, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS year,
       CASE WHEN MONTH IS NULL OR MONTH = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(MONTH, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS month,
       CASE WHEN DAY IS NULL OR DAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS day,
       CASE WHEN DAY_OF_WEEK IS NULL OR DAY_OF_WEEK = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DAY_OF_WEEK, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS day_of_week,
       AIRLINE AS airline,
       CASE WHEN FLIGHT_NUMBER IS NULL OR FLIGHT_NUMBER = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(FLIGHT_NUMBER, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS flight_number,
       TAIL_NUMBER AS tail_number,
       ORIGIN_AIRPORT AS origin_airport,
       DESTINATION_AIRPORT AS destination_airport,
       CASE WHEN SCHEDULED_DEPARTURE IS NULL OR SCHEDULED_DEPARTURE = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(SCHEDULED_DEPARTURE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS scheduled_departure,
       CASE WHEN DEPARTURE_TIME IS NULL OR DEPARTURE_TIME = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DEPARTURE_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS departure_time,
       CASE WHEN DEPARTURE_DELAY IS NULL OR DEPARTURE_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DEPARTURE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS departure_delay,
       CASE WHEN TAXI_OUT IS NULL OR TAXI_OUT = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(TAXI_OUT, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS taxi_out,
       CASE WHEN WHEELS_OFF IS NULL OR WHEELS_OFF = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(WHEELS_OFF, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS wheels_off,
       CASE WHEN SCHEDULED_TIME IS NULL OR SCHEDULED_TIME = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(SCHEDULED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS scheduled_time,
       CASE WHEN ELAPSED_TIME IS NULL OR ELAPSED_TIME = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(ELAPSED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS elapsed_time,
       CASE WHEN AIR_TIME IS NULL OR AIR_TIME = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(AIR_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS air_time,
       CASE WHEN DISTANCE IS NULL OR DISTANCE = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DISTANCE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS distance,
       CASE WHEN WHEELS_ON IS NULL OR WHEELS_ON = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(WHEELS_ON, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS wheels_on,
       CASE WHEN TAXI_IN IS NULL OR TAXI_IN = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(TAXI_IN, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS taxi_in,
       CASE WHEN SCHEDULED_ARRIVAL IS NULL OR SCHEDULED_ARRIVAL = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(SCHEDULED_ARRIVAL, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS scheduled_arrival,
       CASE WHEN ARRIVAL_TIME IS NULL OR ARRIVAL_TIME = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(ARRIVAL_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS arrival_time,
       CASE WHEN ARRIVAL_DELAY IS NULL OR ARRIVAL_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(ARRIVAL_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS arrival_delay,
       CASE WHEN DIVERTED IS NULL OR DIVERTED = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(DIVERTED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS diverted,
       CASE WHEN CANCELLED IS NULL OR CANCELLED = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(CANCELLED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS cancelled,
       CANCELLATION_REASON AS cancellation_reason,
       CASE WHEN AIR_SYSTEM_DELAY IS NULL OR AIR_SYSTEM_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(AIR_SYSTEM_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS air_system_delay,
       CASE WHEN SECURITY_DELAY IS NULL OR SECURITY_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(SECURITY_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS security_delay,
       CASE WHEN AIRLINE_DELAY IS NULL OR AIRLINE_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(AIRLINE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS airline_delay,
       CASE WHEN LATE_AIRCRAFT_DELAY IS NULL OR LATE_AIRCRAFT_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(LATE_AIRCRAFT_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS late_aircraft_delay,
       CASE WHEN WEATHER_DELAY IS NULL OR WEATHER_DELAY = 'NA' THEN NULL ELSE TRY_CAST(regexp_extract(WEATHER_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) END AS weather_delay, 'file' AS source
FROM landed_flights
WHERE NOT ((YEAR IS NOT NULL AND YEAR <> 'NA' AND (NOT regexp_matches(YEAR, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(YEAR, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (MONTH IS NOT NULL AND MONTH <> 'NA' AND (NOT regexp_matches(MONTH, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(MONTH, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DAY IS NOT NULL AND DAY <> 'NA' AND (NOT regexp_matches(DAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DAY_OF_WEEK IS NOT NULL AND DAY_OF_WEEK <> 'NA' AND (NOT regexp_matches(DAY_OF_WEEK, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DAY_OF_WEEK, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (FLIGHT_NUMBER IS NOT NULL AND FLIGHT_NUMBER <> 'NA' AND (NOT regexp_matches(FLIGHT_NUMBER, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(FLIGHT_NUMBER, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (SCHEDULED_DEPARTURE IS NOT NULL AND SCHEDULED_DEPARTURE <> 'NA' AND (NOT regexp_matches(SCHEDULED_DEPARTURE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(SCHEDULED_DEPARTURE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DEPARTURE_TIME IS NOT NULL AND DEPARTURE_TIME <> 'NA' AND (NOT regexp_matches(DEPARTURE_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DEPARTURE_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DEPARTURE_DELAY IS NOT NULL AND DEPARTURE_DELAY <> 'NA' AND (NOT regexp_matches(DEPARTURE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DEPARTURE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (TAXI_OUT IS NOT NULL AND TAXI_OUT <> 'NA' AND (NOT regexp_matches(TAXI_OUT, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(TAXI_OUT, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (WHEELS_OFF IS NOT NULL AND WHEELS_OFF <> 'NA' AND (NOT regexp_matches(WHEELS_OFF, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(WHEELS_OFF, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (SCHEDULED_TIME IS NOT NULL AND SCHEDULED_TIME <> 'NA' AND (NOT regexp_matches(SCHEDULED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(SCHEDULED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (ELAPSED_TIME IS NOT NULL AND ELAPSED_TIME <> 'NA' AND (NOT regexp_matches(ELAPSED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(ELAPSED_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (AIR_TIME IS NOT NULL AND AIR_TIME <> 'NA' AND (NOT regexp_matches(AIR_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(AIR_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DISTANCE IS NOT NULL AND DISTANCE <> 'NA' AND (NOT regexp_matches(DISTANCE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DISTANCE, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (WHEELS_ON IS NOT NULL AND WHEELS_ON <> 'NA' AND (NOT regexp_matches(WHEELS_ON, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(WHEELS_ON, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (TAXI_IN IS NOT NULL AND TAXI_IN <> 'NA' AND (NOT regexp_matches(TAXI_IN, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(TAXI_IN, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (SCHEDULED_ARRIVAL IS NOT NULL AND SCHEDULED_ARRIVAL <> 'NA' AND (NOT regexp_matches(SCHEDULED_ARRIVAL, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(SCHEDULED_ARRIVAL, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (ARRIVAL_TIME IS NOT NULL AND ARRIVAL_TIME <> 'NA' AND (NOT regexp_matches(ARRIVAL_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(ARRIVAL_TIME, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (ARRIVAL_DELAY IS NOT NULL AND ARRIVAL_DELAY <> 'NA' AND (NOT regexp_matches(ARRIVAL_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(ARRIVAL_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (DIVERTED IS NOT NULL AND DIVERTED <> 'NA' AND (NOT regexp_matches(DIVERTED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(DIVERTED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (CANCELLED IS NOT NULL AND CANCELLED <> 'NA' AND (NOT regexp_matches(CANCELLED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(CANCELLED, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (AIR_SYSTEM_DELAY IS NOT NULL AND AIR_SYSTEM_DELAY <> 'NA' AND (NOT regexp_matches(AIR_SYSTEM_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(AIR_SYSTEM_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (SECURITY_DELAY IS NOT NULL AND SECURITY_DELAY <> 'NA' AND (NOT regexp_matches(SECURITY_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(SECURITY_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (AIRLINE_DELAY IS NOT NULL AND AIRLINE_DELAY <> 'NA' AND (NOT regexp_matches(AIRLINE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(AIRLINE_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (LATE_AIRCRAFT_DELAY IS NOT NULL AND LATE_AIRCRAFT_DELAY <> 'NA' AND (NOT regexp_matches(LATE_AIRCRAFT_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(LATE_AIRCRAFT_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL))
       OR (WEATHER_DELAY IS NOT NULL AND WEATHER_DELAY <> 'NA' AND (NOT regexp_matches(WEATHER_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$') OR TRY_CAST(regexp_extract(WEATHER_DELAY, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1) AS INTEGER) IS NULL)))
