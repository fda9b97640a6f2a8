-- Rows and delay minutes of the six outputs of 1 July 2024, as known that day and on 15 August.
WITH publishes AS (
    SELECT 1 AS run, DATE '2024-07-01' AS known_on UNION ALL SELECT 2, DATE '2024-08-15'
), current AS (
    SELECT p.run, f.* FROM publishes p JOIN daily_flights f ON f.load_date <= p.known_on
    QUALIFY row_number() OVER (PARTITION BY p.run, flight_id ORDER BY load_date DESC, report_id DESC) = 1
), flown AS (
    SELECT *, coalesce(air_system_delay, 0) + coalesce(security_delay, 0) + coalesce(airline_delay, 0)
              + coalesce(late_aircraft_delay, 0) + coalesce(weather_delay, 0) AS minutes
    FROM current
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
      AND try_cast(concat_ws('-', year, month, day) AS DATE) < DATE '2024-07-01'
), facts AS (
    SELECT f.run, a.airline, f.origin_airport, f.destination_airport, f.minutes
    FROM flown f LEFT JOIN daily_airlines a ON f.airline = a.iata_code
    UNION ALL
    SELECT p.run, a.airline, NULL, NULL, 0 FROM publishes p, daily_airlines a
    WHERE NOT EXISTS (SELECT 1 FROM flown f WHERE f.run = p.run AND f.airline = a.iata_code)
), outputs AS (
    SELECT run, 'flight_fact' AS output, unnest(['csv', 'parquet']) AS format, count(*) AS n, sum(minutes) AS minutes
    FROM facts GROUP BY run
    UNION ALL
    SELECT run, 'airport_dimension', unnest(['csv', 'parquet']), (SELECT count(*) FROM daily_airports), NULL FROM publishes
    UNION ALL
    SELECT run, 'origin_delay_mart', 'parquet', count(DISTINCT (f.airline, p.airport)), sum(minutes)
    FROM facts f LEFT JOIN daily_airports p ON f.origin_airport = p.iata_code GROUP BY run
    UNION ALL
    SELECT run, 'destination_delay_mart', 'parquet', count(DISTINCT (f.airline, p.airport)), sum(minutes)
    FROM facts f LEFT JOIN daily_airports p ON f.destination_airport = p.iata_code GROUP BY run
)
SELECT o.output, o.format, o.n AS old_rows, n.n AS new_rows, CAST(o.minutes AS BIGINT) AS old_minutes,
       CAST(n.minutes AS BIGINT) AS new_minutes
FROM outputs o JOIN outputs n ON o.output = n.output AND o.format = n.format AND o.run = 1 AND n.run = 2
