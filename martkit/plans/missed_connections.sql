-- Connections of 45 to 180 minutes at each airport, and those that delays broke.
WITH current AS (
    SELECT * FROM daily_flights
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY load_date DESC, report_id DESC) = 1
), dated AS (
    SELECT *, try_cast(concat_ws('-', year, month, day) AS DATE) AS date,
           (scheduled_departure // 100 * 60 + scheduled_departure % 100) % 1440 AS leaves,
           (scheduled_arrival // 100 * 60 + scheduled_arrival % 100) % 1440 AS lands
    FROM current
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND cancelled = 0 AND diverted = 0
      AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
), timed AS (
    SELECT origin_airport, destination_airport, departure_delay, arrival_delay,
           date_diff('day', DATE '1970-01-01', date) * 1440 + leaves AS leaves,
           date_diff('day', DATE '1970-01-01', date) * 1440 + lands + CASE WHEN lands <= leaves THEN 1440 ELSE 0 END AS lands
    FROM dated WHERE date IS NOT NULL
), pairs AS (
    SELECT a.destination_airport AS airport,
           b.leaves + b.departure_delay - a.lands - a.arrival_delay < 45 AS missed
    FROM timed a JOIN timed b
      ON a.destination_airport = b.origin_airport AND b.leaves BETWEEN a.lands + 45 AND a.lands + 180
     AND b.destination_airport <> a.origin_airport
)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM pairs GROUP BY airport
