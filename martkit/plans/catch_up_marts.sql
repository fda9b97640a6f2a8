-- The origin delay mart of 1 to 3 July 2024, each from the reports loaded by that date.
WITH days AS (
    SELECT CAST(day AS DATE) AS run_date FROM generate_series(DATE '2024-07-01', DATE '2024-07-03', INTERVAL 1 DAY) t(day)
), current AS (
    SELECT d.run_date, f.* FROM days d JOIN daily_flights f ON f.load_date <= d.run_date
    QUALIFY row_number() OVER (PARTITION BY d.run_date, flight_id ORDER BY load_date DESC, report_id DESC) = 1
), named AS (
    SELECT c.run_date, a.airline, c.origin_airport, coalesce(air_system_delay, 0) AS a, coalesce(security_delay, 0) AS b,
           coalesce(airline_delay, 0) AS c, coalesce(late_aircraft_delay, 0) AS d, coalesce(weather_delay, 0) AS e
    FROM current c LEFT JOIN daily_airlines a ON c.airline = a.iata_code
    UNION ALL
    SELECT d.run_date, a.airline, NULL, NULL, NULL, NULL, NULL, NULL FROM days d, daily_airlines a
    WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.run_date = d.run_date AND c.airline = a.iata_code)
)
SELECT run_date, n.airline, p.airport, CAST(sum(a) AS BIGINT) AS total_air_system_delay, CAST(sum(b) AS BIGINT) AS total_security_delay,
       CAST(sum(c) AS BIGINT) AS total_airline_delay, CAST(sum(d) AS BIGINT) AS total_late_aircraft_delay,
       CAST(sum(e) AS BIGINT) AS total_weather_delay
FROM named n LEFT JOIN daily_airports p ON n.origin_airport = p.iata_code
GROUP BY run_date, n.airline, p.airport
