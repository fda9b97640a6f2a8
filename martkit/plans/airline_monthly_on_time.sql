-- On-time arrival performance per carrier code and month of the real flight date.
WITH d AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS fd FROM flights
           WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
     c AS (SELECT *, coalesce(cancelled = 0 AND diverted = 0 AND arrival_delay IS NOT NULL, FALSE) AS done
           FROM d WHERE fd IS NOT NULL)
SELECT airline, CAST(month(fd) AS INT) AS month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled, count(*) FILTER (WHERE diverted = 1) AS diverted,
       count(*) FILTER (WHERE done) AS completed, count(*) FILTER (WHERE done AND arrival_delay < 15) AS on_time,
       CASE WHEN count(*) FILTER (WHERE done) > 0 THEN
            (count(*) FILTER (WHERE done AND arrival_delay < 15))::DOUBLE / count(*) FILTER (WHERE done) END AS on_time_rate
FROM c GROUP BY airline, month(fd)
