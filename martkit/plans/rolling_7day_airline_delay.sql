-- Per carrier and day, mean arrival delay of completed flights over the seven days ending that day.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS flight_date,
                  coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) AS done FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
     g AS (SELECT airline, flight_date, count(*) FILTER (WHERE done) AS day_completed,
                  sum(arrival_delay) FILTER (WHERE done) AS dd FROM d WHERE flight_date IS NOT NULL GROUP BY airline, flight_date)
SELECT a.airline, a.flight_date, a.day_completed, sum(b.day_completed) AS window_completed,
       CASE WHEN sum(b.day_completed) > 0 THEN sum(b.dd)::DOUBLE / sum(b.day_completed) END AS rolling_mean_arrival_delay
FROM g a JOIN g b ON a.airline IS NOT DISTINCT FROM b.airline
               AND b.flight_date BETWEEN a.flight_date - INTERVAL 6 DAY AND a.flight_date
GROUP BY a.airline, a.flight_date, a.day_completed
